"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from termspace.functions.porter import stem_words

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Words consist of letters, numbers and underscores. Raw words consist of anything except ASCII whitespace.
WORD_CHARACTERS = r"\p{L}\p{N}_"
RAW_WORD_PATTERN = r"[^ \t\n\r\f]+"
# Matches an entity, even a malformed one: an ampersand, optional hashes, optional word characters and a semicolon.
ENTITY_PATTERN = f"&#*[{WORD_CHARACTERS}]*;"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null on overflow or any other input."""
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))


def strip_entities(text: Column, replacement: str = "") -> Column:
    """Replace entities in one pass without decoding them. By default ``a&#xA;b`` becomes ``ab``."""
    return regexp_replace(text, ENTITY_PATTERN, replacement)


def lowercase(text: Column) -> Column:
    """Lowercase using Unicode's default rules. The collation makes the result independent of the executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def word_tokens(text: Column) -> Column:
    """Tokenize text into lowercase words, in order. ``Don't`` gives ``don`` and ``t``; null gives an empty array."""
    return regexp_extract_all(
        lowercase(_null_to_empty(text)), lit(f"[{WORD_CHARACTERS}]+"), 0
    )


def stemmed_tokens(text: Column) -> Column:
    """Tokenize text as ``word_tokens`` does and return the Porter stem of each token."""
    return stem_words(
        regexp_replace(lowercase(_null_to_empty(text)), f"[^{WORD_CHARACTERS} ]", " ")
    )


def raw_words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation. Null gives an empty array."""
    return regexp_extract_all(_null_to_empty(text), lit(RAW_WORD_PATTERN), 0)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
