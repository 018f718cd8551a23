"""Tokenises text in any script into words and hashes them with NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import regex

GAP, MARK, LETTER, CAPITAL, IDEOGRAPH, DIGIT, SIGN = range(7)

# A later class overrides an earlier one.
_CLASS_PATTERNS = {
    MARK: r"\p{M}+",
    LETTER: r"\p{L}+",
    CAPITAL: r"[\p{Lu}\p{Lt}]+",
    IDEOGRAPH: r"(?V1)[\p{L}&&[\p{Han}\p{Hiragana}\p{Katakana}]]+",
    DIGIT: r"\p{N}+",
    SIGN: r"[\p{Sc}%°]+",
}
# Adjacent characters of the same family form a word. In a negative family, each character is a word.
_FAMILIES = np.array([0, 1, 1, 1, -1, 2, -1], np.int8)
# Unicode has no letters or numbers at or above this code point.
_CODE_POINTS = 0x34000
_PIECE_CHARS = 2**18


class Words(NamedTuple):
    """Each word's start and end offsets, case-insensitive hash and first character's class."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray


class Alphabet:
    """Lookup tables for each character's class and lowercase form. Create it once per task."""

    def __init__(self) -> None:
        self._lower = np.arange(_CODE_POINTS + 1, dtype="<u4")
        all_chars = self._lower.tobytes().decode("utf-32-le", "replace")
        self._classes = np.zeros(len(all_chars), np.uint8)
        for char_class, pattern in _CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, all_chars):
                self._classes[slice(*match.span())] = char_class
        capitals = np.flatnonzero(self._classes == CAPITAL)
        self._lower[capitals] = [
            ord(all_chars[code_point].lower()[0]) for code_point in capitals
        ]
        self._lower[self._classes == GAP] = 0
        self._weights = mix64(np.arange(1, 257, dtype=np.uint64))

    def characters(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield classes and lowercase code points (0 for ``GAP``), in chunks split before a space."""
        start = 0
        while True:
            end = text.find(" ", start + _PIECE_CHARS)
            chunk = text[start:end] if end > 0 else text[start:]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.intp
            )
            yield self._classes.take(code_points, mode="clip"), self._lower.take(
                code_points, mode="clip"
            )
            if end < 0:
                return
            start = end

    def words(self, text: str) -> Words:
        """Split ``text`` into runs of letters, runs of digits, single ideographs and unit signs."""
        chunk_words, offset = [], 0
        for classes, code_points in self.characters(text):
            families = _FAMILIES.take(classes)
            is_boundary = np.ones(len(code_points) + 1, bool)
            is_boundary[1:-1] = (families[1:] != families[:-1]) | (families[1:] < 0)
            boundaries = is_boundary.nonzero()[0]
            starts, ends = boundaries[:-1], boundaries[1:]
            positions = np.arange(len(code_points)) - starts.repeat(ends - starts)
            terms = self._weights.take(positions & 255) * code_points
            is_word = families[starts] != 0
            starts, ends = starts[is_word], ends[is_word]
            hashes = mix64(np.add.reduceat(terms, starts))
            chunk_words.append(
                Words(starts + offset, ends + offset, hashes, classes[starts])
            )
            offset += len(code_points)
        return (
            chunk_words[0]
            if len(chunk_words) == 1
            else Words(*map(np.concatenate, zip(*chunk_words)))
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


_WINDOW_WEIGHTS = mix64(np.arange(1, 65, dtype=np.uint64)) | 1
MAX_WINDOW = len(_WINDOW_WEIGHTS)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash per sliding window of size ``width`` (at most ``MAX_WINDOW``)."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    return np.correlate(hashes, _WINDOW_WEIGHTS[:width]).view(np.int64)


def lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or 0 where missing."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = keys.searchsorted(query_keys)
    return values.take(indices, mode="clip") * (
        keys.take(indices, mode="clip") == query_keys
    )
