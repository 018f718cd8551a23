"""Batch-encodes texts with a public tokenizer, producing exactly the same ids as its library.

Texts are split into fragments at safe boundaries: a single space or newline between two visible
characters, which no token spans. This avoids passing long texts to the library. Most fragments are
repeated words, so results are cached and only cache misses are encoded, in batches of equal byte
size.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterbook.llm.arrow import slice_by_bytes

# Recommended maximum input size for a single encoder call.
BATCH_BYTES = 4 * 2**20
_LIBRARY_BATCH_BYTES = 32 * 2**10
_REMEMBERED_BYTES = 16 * 2**20
_FRAGMENTS_PER_RUN = 64
_IDS = pa.list_(pa.uint32())
# UTF-8 lead bytes that never start whitespace, a control character or a visible space symbol.
# The one exception, the ideographic space, is checked separately.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE3, 0xEE), 0xF0]
)
_IDEOGRAPHIC_SPACE = list("\u3000".encode())
_PROBE = " It's 3.5 km, isn't it?\nNo.  Of the\nin a 12 345 (é) - \"x\" 's\n\n東京 は\n#1 ... ok \n"

Encode = Callable[[pa.StringArray], pa.ListArray]


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file, shipped to executors with each task."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(file.suffix, file.read_bytes())


class Encoder:
    """A per-task tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        load = (
            _load_hf_tokenizer if vocabulary.suffix == ".json" else _load_sentencepiece
        )
        self._encode, self._prefix, probe = load(vocabulary.content)
        self._forget()
        # Only split on separators that this tokenizer's tokens do not span.
        expected_ids = (
            self._encode(pa.array([self._prefix + probe])).flatten().to_numpy()
        )
        for self._separators in (b" \n", b" ", b""):
            if np.array_equal(self.ids(pa.array([probe]))[0], expected_ids):
                break

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._look_up(texts)[1]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        cache_indices, lengths = self._look_up(texts)
        return self._ids.take(cache_indices).flatten().to_numpy(), lengths

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), pa.array([], _IDS)

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Cache new fragments, then return each fragment's cache index and each text's token count."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        texts = pc.binary_join_element_wise(self._prefix, texts.cast(pa.string()), "")
        data, offsets = _to_buffers(texts)
        is_boundary = _find_safe_boundaries(data, self._separators)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        n_cached = len(self._known)
        fragments = pa.concat_arrays(
            [self._known, _to_string_array(data, bounds)]
        ).dictionary_encode()
        misses = fragments.dictionary[n_cached:]
        cache_indices = fragments.indices[n_cached:]
        new_ids = (
            self._encode(misses[batch])
            for batch in slice_by_bytes(misses, _LIBRARY_BATCH_BYTES)
        )
        self._known, self._ids = fragments.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )

        token_counts = self._ids.value_lengths().take(cache_indices).to_numpy()
        token_offsets = np.concatenate([[0], np.cumsum(token_counts, dtype=np.int64)])
        return cache_indices, np.diff(token_offsets[bounds.searchsorted(offsets)])


def _load_sentencepiece(content: bytes) -> tuple[Encode, str, str]:
    """Load a SentencePiece model and return its encode function, text prefix and probe text.

    SentencePiece prepends a space to its input, which replaces the one stripped from each fragment.
    """
    processor = SentencePieceProcessor(model_proto=content)

    def encode(fragments: pa.StringArray) -> pa.ListArray:
        texts = [fragment.removeprefix(" ") for fragment in fragments.to_pylist()]
        return pa.array(processor.encode(texts, num_threads=1), _IDS)

    return encode, " ", _PROBE


def _load_hf_tokenizer(content: bytes) -> tuple[Encode, str, str]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the library's own cache: it only sees new words, and its memory is never freed.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    byte_lengths = _token_byte_lengths(json.loads(content))

    def encode_batch(texts: pa.StringArray) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def encode(fragments: pa.StringArray) -> pa.ListArray:
        if byte_lengths is None:
            return pa.array(encode_batch(fragments), _IDS)
        # Encoding runs of fragments is twice as fast. Token byte lengths recover the boundaries.
        data, offsets = _to_buffers(fragments)
        is_run_boundary = ~_find_safe_boundaries(data, b" \n")[offsets]
        is_run_boundary[::_FRAGMENTS_PER_RUN] = True
        encoded_runs = encode_batch(_to_string_array(data, offsets[is_run_boundary]))
        ids = np.fromiter(chain.from_iterable(encoded_runs), np.uint32)
        token_offsets = np.cumsum(byte_lengths[ids]).searchsorted(offsets, "right")
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        encode,
        "",
        _PROBE + "".join(f"a {token} b\n{token}\n" for token in added_tokens),
    )


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer is not plain byte-level."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    vocabulary = config["model"]["vocab"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(byte in vocabulary for byte in ByteLevel.alphabet())
        or any(
            t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
            for t in added
        )
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
    byte_lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _find_safe_boundaries(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` of separators between visible characters."""
    is_safe = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_safe[1:-2] |= data[1:-1] == separator
    positions = np.flatnonzero(is_safe)
    prev_starts = positions - 1
    continuations = np.flatnonzero(data[prev_starts] & 0xC0 == 0x80)
    while len(continuations):
        prev_starts[continuations] -= 1
        continuations = continuations[data[prev_starts[continuations]] & 0xC0 == 0x80]
    is_safe[positions] = _is_visible(data, prev_starts) & _is_visible(
        data, positions + 1
    )
    return is_safe


def _is_visible(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lead_bytes = data[starts]
    is_visible = _IS_VISIBLE[lead_bytes]
    ambiguous = np.flatnonzero(lead_bytes == _IDEOGRAPHIC_SPACE[0])
    char_bytes = data[starts[ambiguous, None] + np.arange(len(_IDEOGRAPHIC_SPACE))]
    is_visible[ambiguous] = (char_bytes != _IDEOGRAPHIC_SPACE).any(axis=1)
    return is_visible


def _to_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the string offsets into that view."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
