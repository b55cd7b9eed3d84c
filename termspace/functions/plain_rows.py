"""Fast path that validates and decodes plain XML rows, which make up nearly all of a dump, without an XML parser.

A plain row is a self-closing element with up to 24 double-quoted attributes, of any name and in any order, including
a numeric ``Id`` and a ``Text``. Every plain row is well-formed XML. Other lines may be too, but need a full parser.
"""

from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    contains,
    conv,
    create_map,
    decode,
    is_valid_utf8,
    length,
    lit,
    lpad,
    regexp_extract,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

MAX_ATTRIBUTES = 24
# The predefined XML entities.
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

# Numeric character references for tab, LF, CR and most code points from U+0020 up, excluding any that XML forbids.
_HEX_CODE_POINT = (
    "(?i:[9ad]|[2-9a-f][0-9a-f]|[1-9a-f][0-9a-f]{2}|[1-9a-c][0-9a-f]{3}|1[0-9a-f]{4})"
)
_DECIMAL_CODE_POINT = (
    "(?:9|1[03]|3[2-9]|[4-9][0-9]|[1-9][0-9]{2,3}|[1-4][0-9]{4}|1[0-9]{5})"
)
# Enumerated control characters compile to a single table lookup, which is several times faster than a range.
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(0x20))
_UNESCAPED_CHARS = f'(?>[^"<&{_CONTROL_CHARS}]*)'
_ATTRIBUTE_VALUE = f"{_UNESCAPED_CHARS}(?:&(?:{'|'.join(ENTITIES)}|#x{_HEX_CODE_POINT}|#{_DECIMAL_CODE_POINT});{_UNESCAPED_CHARS})*+"
# Letters that XML allows in names: Latin, Greek, Cyrillic and Chinese.
_NAME_START_CHARS = "A-Za-z_À-ÖØ-öø-ÿΑ-ΡΣ-ώА-я一-龥"
_ATTRIBUTE_NAME = (
    f"(?>[A-Za-z]++(?==)|[{_NAME_START_CHARS}][{_NAME_START_CHARS}0-9.:-]*+)"
)
# A value ending in this sequence would be misread as the start of an Id or Text attribute.
_AMBIGUOUS_ATTRIBUTE_START = ' (?:Id|Text)="'


def _build_attribute_pattern(later: str, number: int) -> str:
    """Build a regex for an attribute followed by ``later``. Its name, capture group ``number``, must be unique."""
    is_unique = "".join(rf"(?!\{group}=)" for group in range(1, number))
    return f'(?: {is_unique}(?!Id="[0-9]*+[^"])({_ATTRIBUTE_NAME})="(?!{_AMBIGUOUS_ATTRIBUTE_START}){_ATTRIBUTE_VALUE}"{later})?+'


_PLAIN_ROW_PATTERN = rf"\A *<row{reduce(_build_attribute_pattern, range(MAX_ATTRIBUTES, 0, -1), '')} */> *\z"
# UTF-8 prefix of U+FFC0 to U+FFFF. XML forbids the last two code points in that range.
_NONCHARACTER_PREFIX = b"\xef\xbf"
_BYTE_ORDER_MARK = "0000FEFF"


def is_plain_row(line: Column) -> Column:
    """Check that the line is a single plain row with no duplicate attributes."""
    has_id, has_text = (
        line.contains(f'<row {name}="') | line.contains(f'" {name}="')
        for name in ("Id", "Text")
    )
    has_valid_chars = is_valid_utf8(line) & ~contains(
        line, lit(_NONCHARACTER_PREFIX).cast("string")
    )
    return line.rlike(_PLAIN_ROW_PATTERN) & has_id & has_text & has_valid_chars


def _written(line: Column, name: str) -> Column:
    return regexp_extract(line, f' {name}="(?<=(?:<row|") {name}=")([^"]*)', 1)


def extract_plain_id(line: Column) -> Column:
    """Extract the ``Id`` of a plain row, or null if it is empty or overflows a bigint."""
    return _written(line, "Id").try_cast("bigint")


def extract_plain_text(line: Column) -> Column:
    """Extract the ``Text`` of a plain row and decode its entities."""

    def decode_part(part: Column, number: Column) -> Column:
        reference = substring_index(part, ";", 1)
        remainder = substr(part, length(reference) + 2)
        return when(number == 0, part).otherwise(
            concat(_decode_entity(reference), remainder)
        )

    raw = _written(line, "Text")
    return when(
        line.contains("&"), array_join(transform(split(raw, "&"), decode_part), "")
    ).otherwise(raw)


def _decode_entity(reference: Column) -> Column:
    """Decode a named or numeric character reference such as ``amp``, ``#38`` or ``#x26``."""
    named_char = try_element_at(
        create_map(*map(lit, chain(*ENTITIES.items()))), reference
    )
    digits = btrim(reference, lit("#x"))
    hex_code = lpad(
        when(reference.startswith("#x"), digits).otherwise(conv(digits, 10, 16)), 8, "0"
    )
    return coalesce(
        named_char, decode(unhex(concat(lit(_BYTE_ORDER_MARK), hex_code)), "UTF-32")
    )
