"""Column expressions for title cleaning and tokenising.

The cleaning chain is lower-case, delete ASCII digits, delete Roman numerals,
drop stop words, delete ASCII punctuation, in that order. Every step is a
native Spark expression (``lower``, ``translate``, Java regular expressions,
array higher-order functions), so titles are cleaned inside the scan stage
without any Python evaluation.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: tab, line feed, vertical
# tab, form feed, carriage return, the information separators U+001C-U+001F,
# space, next line, no-break space, ogham space mark, the spaces U+2000-U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

def _char_class(chars: str) -> str:
    """The body of a regex character class matching ``chars``, as code-point ranges."""
    points = sorted(ord(c) for c in chars)
    parts, start = [], 0
    for i in range(1, len(points) + 1):
        if i == len(points) or points[i] != points[i - 1] + 1:
            lo, hi = points[start], points[i - 1]
            parts.append(f"\\x{{{lo:04x}}}" + (f"-\\x{{{hi:04x}}}" if hi > lo else ""))
            start = i
    return "".join(parts)


# The white-space characters as a character-class body, valid in Java (Spark)
# and RE2 (DuckDB).
WHITESPACE_CLASS = _char_class(WHITESPACE_CHARS)

# A run of characters that are not white space: one token.
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Well-formed Roman numerals from 1 to 4999.
NUMERAL = "m{0,4}(?:cm|cd|d?c{0,3})(?:xc|xl|l?x{0,3})(?:ix|iv|v?i{0,3})"

# A word is a maximal run of letters, numeric characters and underscores of
# any script. A word that is a numeral, ignoring case, is removed together with
# one dot directly after it. The look-ahead keeps the empty numeral out.
ROMAN_NUMERAL_PATTERN = (
    "(?iu)(?<![\\p{L}\\p{N}_])(?=[mdclxvi])" + NUMERAL + "(?![\\p{L}\\p{N}_])\\.?"
)

# The 32 ASCII punctuation characters and the ten ASCII digits.
ASCII_PUNCTUATION = string.punctuation
ASCII_DIGITS = string.digits

# A run of ASCII punctuation and white space.
SEPARATOR_PATTERN = f"[{WHITESPACE_CLASS}{_char_class(ASCII_PUNCTUATION)}]+"


def lowercase(c: Column) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(c)


def strip_digits(c: Column) -> Column:
    """Delete the ASCII digits 0-9, even inside words; nothing is inserted."""
    return F.translate(c, ASCII_DIGITS, "")


def strip_roman_numerals(c: Column) -> Column:
    """Delete whole-word Roman numerals 1-4999 (any case) and one trailing dot."""
    return F.regexp_replace(c, ROMAN_NUMERAL_PATTERN, "")


def strip_punctuation(c: Column) -> Column:
    """Delete the 32 ASCII punctuation characters without inserting spaces."""
    return F.translate(c, ASCII_PUNCTUATION, "")


def tokens(c: Column) -> Column:
    """Split on runs of Unicode white space; never yields an empty token."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def without_words(token_array: Column, words: Iterable[str]) -> Column:
    """Drop array elements exactly equal to one of ``words``, keeping order and repeats.

    The membership test becomes a hash-set lookup (``INSET``) in the plan.
    """
    word_list = sorted(set(words))
    if not word_list:
        return token_array
    return F.filter(token_array, lambda t: ~t.isin(word_list))


def drop_stop_words(c: Column, words: Iterable[str]) -> Column:
    """Tokenise, drop stop words and rejoin the rest with single spaces."""
    return F.array_join(without_words(tokens(c), words), " ")


def pre_stop_words(title: Column) -> Column:
    """The cleaning steps that run before stop-word removal."""
    return strip_roman_numerals(strip_digits(lowercase(title)))


def clean_text(title: Column, words: Iterable[str]) -> Column:
    """The whole cleaning chain; null stays null and an emptied title gives ''."""
    return strip_punctuation(drop_stop_words(pre_stop_words(title), words))


def clean_words(title: Column, words: Iterable[str]) -> Column:
    """The words the keyword job counts: tokens of the cleaned title.

    Punctuation removal never creates or removes white space, so removing it
    token by token and dropping tokens that become empty gives the same words
    as cleaning the whole string and splitting it again.
    """
    kept = without_words(tokens(pre_stop_words(title)), words)
    return F.filter(F.transform(kept, strip_punctuation), lambda t: t != "")
