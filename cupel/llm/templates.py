"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from cupel.llm.characters import code_points, lower_case, members, splitmix64

WORD, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""
# Units of length, mass, volume, time, currency and more. UNIT_WORDS also match with a plural "s".
UNIT_SYMBOLS = (
    "mm cm km ft mg kg lb lbs oz ml sec min hr hrs mph kph usd eur feet inches pence"
)
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    acre hectare milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre
    cup pint quart gallon second minute hour day week month year cent dollar euro yen rupee
    percent degree watt volt joule calorie
"""
# Words that are capitalised at the start of a sentence and must not be classified as names.
SENTENCE_OPENERS = """
    a an the this that these those each every all some there he she it we you they his her its their
    how what when where which who why if and but or so then after before at by for from in of on to
    with is are was were do does did can find compute calculate suppose given
"""

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
_POSITION_WEIGHTS = splitmix64(np.arange(256)) | np.uint64(1)
_PLACEHOLDERS = splitmix64(np.arange(4) + 1000)
_WINDOW_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Tokens from a batch of texts, as parallel arrays of text index (``owners``), kind and value.

    A value is a hash of the lower-cased token. Punctuation and whitespace produce no tokens.
    """

    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes with each number, name and unit replaced by its placeholder."""
        return np.where(self.kinds == WORD, self.values, _PLACEHOLDERS[self.kinds])


def tokenize(texts: Sequence[str]) -> Tokens:
    char_codes = code_points(" ".join(["", *texts, ""]))
    starts, hashes, is_numeric = _split_tokens(char_codes)
    is_capitalised = (
        members(r"[\p{Lu}\p{Lt}]")[char_codes[starts]]
        & members(r"\p{Ll}")[char_codes[starts + 1]]
    )
    kinds = np.where(is_numeric, NUMBER, np.where(is_capitalised, NAME, WORD)).astype(
        np.int8
    )
    lexicon_hashes, lexicon_kinds = _lexicon()
    lexicon_indices = np.searchsorted(lexicon_hashes[:-1], hashes)
    in_lexicon = lexicon_hashes[lexicon_indices] == hashes
    kinds[in_lexicon] = lexicon_kinds[lexicon_indices[in_lexicon]]
    cumulative_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in texts])
    )
    return Tokens(
        np.repeat(np.arange(len(texts)), np.diff(cumulative_counts, prepend=0)),
        kinds,
        hashes,
    )


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` symbols, indexed by start position."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= _WINDOW_BASE
        hashes += symbols[offset : offset + num_windows]
    return hashes


@cache
def _character_types() -> np.ndarray:
    types = np.where(members(r"[\p{L}\p{M}]"), _LETTER, _OTHER).astype(np.int8)
    types[members(r"\p{N}")] = _DIGIT
    types[members(r"[\p{Han}\p{Hiragana}\p{Katakana}]")] = _IDEOGRAPH
    return types


def _split_tokens(char_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's start, hash and numeric flag. Input must have a space at each end."""
    types = _character_types().take(char_codes)
    is_digit = types == _DIGIT
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    types[between_digits[np.isin(char_codes[between_digits], (ord("."), ord(",")))]] = (
        _DIGIT
    )
    boundaries = (
        np.flatnonzero((types[1:] != types[:-1]) | (types[1:] == _IDEOGRAPH)) + 1
    )
    boundaries = np.concatenate(([0], boundaries))
    segment_starts = np.repeat(
        boundaries.astype(np.uint8), np.diff(boundaries, append=len(char_codes))
    )
    offsets = (
        np.arange(len(char_codes), dtype=np.uint32).astype(np.uint8) - segment_starts
    )
    weighted_sums = np.add.reduceat(
        _POSITION_WEIGHTS.take(offsets) * lower_case().take(char_codes), boundaries
    )
    is_token = types[boundaries] != _OTHER
    starts = boundaries[is_token]
    return starts, splitmix64(weighted_sums[is_token]), types[starts] == _DIGIT


@cache
def _lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their corresponding token kinds."""
    units = [word + suffix for word in UNIT_WORDS.split() for suffix in ("", "s")]
    kind_by_word = {
        **dict.fromkeys(SENTENCE_OPENERS.split(), WORD),
        **dict.fromkeys(NUMBER_WORDS.split(), NUMBER),
        **dict.fromkeys(UNIT_SYMBOLS.split() + units, UNIT),
    }
    _, hashes, _ = _split_tokens(code_points(" ".join(["", *kind_by_word, ""])))
    order = np.argsort(hashes)
    return hashes[order], np.array(list(kind_by_word.values()), np.int8)[order]
