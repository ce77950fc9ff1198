"""Encode texts as templates, replacing numbers, names, units and pronouns with typed slots."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablekeep.llm.batches import TextBuffer
from tablekeep.llm.words import Words

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, currency, etc. Plurals ending in "s" also match.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter liter millilitre litre cup pint quart gallon
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen rupee usd eur gbp
    percent degree mph kph watt kw kwh volt joule calorie kb mb gb
"""
# Pronouns that change along with a name.
PRONOUN_WORDS = "he she him her his hers himself herself"
# Common sentence-initial words that are not treated as names when capitalised.
SENTENCE_START_WORDS = """
    a after an and as at before but by calculate each every find for from given how i if in is it
    let of on so suppose that the then there these they this to we what when where which while who
    why with you
"""

_UTF8_CHAR_LENGTHS = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right") + 1


@dataclass(frozen=True)
class SymbolSequences:
    """A batch of texts encoded as `symbols`, with the slot `values` (0 for other symbols)."""

    bounds: np.ndarray
    symbols: np.ndarray
    values: np.ndarray


def encode_words_and_templates(
    texts: pa.Array,
) -> tuple[SymbolSequences, SymbolSequences]:
    """Encode texts as word sequences and as templates, ignoring case, punctuation and whitespace.

    A number is a run of digits or number words, a unit is a unit word after a number, and a name is
    a run of capitalised words. The word encoding still matches a copy whose case was changed.
    """
    cased_words = Words.alphanumeric(TextBuffer.of(texts))
    words = Words.alphanumeric(TextBuffer.of(pc.utf8_lower(texts)))
    hashes = words.hashes()
    first_bytes = words.texts.as_bytes()[words.starts]
    first_char_lengths = _UTF8_CHAR_LENGTHS[first_bytes]
    capitalised = np.flatnonzero(
        cased_words.heads(first_char_lengths) != words.heads(first_char_lengths)
    )
    is_text_start = np.zeros(len(hashes) + 1, bool)
    is_text_start[words.bounds] = True

    word_types = np.full(len(hashes), WORD, np.uint8)
    word_types[
        capitalised[~_is_in_word_list(hashes[capitalised], SENTENCE_START_WORDS)]
    ] = NAME
    word_types[_is_in_word_list(hashes, PRONOUN_WORDS)] = PRONOUN
    word_types[(first_bytes <= ord("9")) | _is_in_word_list(hashes, NUMBER_WORDS)] = (
        NUMBER
    )
    after_number = np.flatnonzero((word_types == NUMBER) & ~is_text_start[1:]) + 1
    word_types[
        after_number[
            _is_in_word_list(hashes[after_number], UNIT_WORDS, endings=("", "s"))
        ]
    ] = UNIT

    is_symbol_start = (
        is_text_start[:-1]
        | (word_types == WORD)
        | (word_types != np.roll(word_types, 1))
    )
    starts = np.flatnonzero(is_symbol_start)
    word_types = word_types[starts]
    template = SymbolSequences(
        bounds=np.searchsorted(starts, words.bounds),
        symbols=np.where(word_types == WORD, hashes[starts], word_types),
        values=np.add.reduceat(hashes, starts)
        * ((word_types != WORD) & (word_types != PRONOUN)),
    )
    return SymbolSequences(words.bounds, hashes, np.zeros_like(hashes)), template


def _is_in_word_list(
    hashes: np.ndarray, listed: str, endings: tuple[str, ...] = ("",)
) -> np.ndarray:
    return pc.is_in(hashes, _hash_word_list(listed, endings)).to_numpy(
        zero_copy_only=False
    )


@cache
def _hash_word_list(listed: str, endings: tuple[str, ...]) -> pa.Array:
    forms = [word + ending for word in listed.split() for ending in endings]
    return pa.array(Words.alphanumeric(TextBuffer.of(pa.array(forms))).hashes())
