"""Converts a text to a template with typed placeholders for numbers, names and units."""

from typing import NamedTuple

import numpy as np

from meterbook.llm.words import CAPITAL, DIGIT, SIGN, Alphabet, mix64, lookup_sorted

_LITERAL, _NUMBER, _NAME, _UNIT = range(1, 5)

# English words whose type can't be inferred from their characters. Literals often start a sentence,
# so capitalisation doesn't make them names. Pronouns count as names because they vary with the name.
_LISTED_WORDS = {
    _LITERAL: """a after all an and are as at before but by calculate can compute determine do does
        each every find for from given how if in is it of on so solve suppose that the then there
        these this to what when where which while who why with""",
    _NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen half twice""",
    _NAME: "he her hers herself him himself his she",
    _UNIT: """mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres
        kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
        mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound
        pounds ml liter liters litre litres gallon gallons cup cups pint pints second seconds minute
        minutes hour hours day days week weeks month months year years mph kph cent cents dollar
        dollars euro euros yen rupee rupees percent degree degrees watt watts volt volts joule
        joules kb mb gb""",
}


class Tokens(NamedTuple):
    """Each token's hash, and the hash of the value it replaces (0 if it isn't a placeholder)."""

    hashes: np.ndarray
    slots: np.ndarray


class Canonicaliser:
    """Tokenises texts, normalising case, punctuation and whitespace. Create it once per task."""

    def __init__(self) -> None:
        self._alphabet = Alphabet()
        type_by_hash = {
            word_hash: token_type
            for token_type, words in _LISTED_WORDS.items()
            for word_hash in self._alphabet.words(words).hashes
        }
        self._listed = np.array(sorted(type_by_hash))
        self._listed_types = np.array(
            [type_by_hash[word_hash] for word_hash in self._listed], np.uint8
        )
        self._class_types = np.full(SIGN + 1, _LITERAL, np.uint8)
        self._class_types[[DIGIT, CAPITAL, SIGN]] = _NUMBER, _NAME, _UNIT
        self._placeholders = mix64(np.arange(_UNIT + 1, dtype=np.uint64))

    def views(self, text: str) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the template tokens of ``text``.

        Adjacent tokens of the same type, as in "1,250.5" or "Mary Ann", share a placeholder. Names
        are detected by capitalisation, so a copy with different casing only matches in the literal
        view.
        """
        starts, ends, hashes, classes = self._alphabet.words(text)
        listed_types = lookup_sorted(hashes, self._listed, self._listed_types)
        types = np.where(listed_types, listed_types, self._class_types.take(classes))
        is_run_start = np.ones(len(types), bool)
        is_run_start[1:] = (types[1:] != types[:-1]) | (starts[1:] - ends[:-1] > 1)
        token_starts = (is_run_start | (types == _LITERAL)).nonzero()[0]
        values = np.add.reduceat(hashes, token_starts)
        types = types[token_starts]
        is_slot = types != _LITERAL
        template = np.where(is_slot, self._placeholders.take(types), values)
        return Tokens(hashes, np.zeros_like(hashes)), Tokens(template, values * is_slot)
