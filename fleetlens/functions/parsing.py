"""Text rules for landed CSV lines, as column expressions.

One physical line is one CSV record.  Fields are comma-separated and may be
double-quoted, with ``""`` standing for a quote inside a quoted field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_space

# All repetitions of groups are possessive: Java's matcher then loops instead of
# recursing, so a field may be of any length.
_INNER = r'[^"]*+(?:""[^"]*+)*+'
# Without a closing quote, the first quote of the last doubled one closes the field.
_UNCLOSED = r'(?:[^"]*+""(?=[^"]*+""))*+[^"]*+'
# One field after a separating comma: a quoted run (with anything after the
# closing quote up to the next comma) or a plain run of non-commas.
_FIELD = rf',("{_INNER}"[^,]*|"{_UNCLOSED}""[^,]*|[^,]*)'
_QUOTED = [rf'^"({_INNER})"([^,]*)$', rf'^"({_UNCLOSED})"("[^,]*)$']

_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]*"
_INTEGER = rf"^{_SPACE}[+-]?[0-9]+{_SPACE}$"
_DECIMAL = rf"^{_SPACE}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}$"
_NAN = rf"^{_SPACE}[+-]?(?i:nan){_SPACE}$"
_NEG_INF = rf"^{_SPACE}-(?i:inf|infinity){_SPACE}$"
_POS_INF = rf"^{_SPACE}\+?(?i:inf|infinity){_SPACE}$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "\\A\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")


def csv_fields(text: Column) -> Column:
    """The raw (still quoted) fields of one CSV record, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove CSV quoting: ``"a""b"`` becomes ``a"b``; plain text is kept as is."""
    plain = field
    for pattern in reversed(_QUOTED):
        inner = F.regexp_replace(F.regexp_extract(field, pattern, 1), '""', '"')
        plain = F.when(field.rlike(pattern), F.concat(inner, F.regexp_extract(field, pattern, 2))).otherwise(plain)
    return F.when(field.startswith('"'), plain).otherwise(field)


def parse_integer(text: Column) -> Column:
    """64-bit integer from text (sign, digits, spaces around); null if not one.

    ``try_cast`` turns values beyond 64 bits into null instead of failing.
    """
    return F.when(text.rlike(_INTEGER), strip_space(text).try_cast("bigint"))


def is_decimal_text(text: Column) -> Column:
    """Decimal number, optionally signed with exponent, or inf/infinity/nan in any case."""
    return text.rlike(_DECIMAL) | text.rlike(_NAN) | text.rlike(_NEG_INF) | text.rlike(_POS_INF)


def parse_decimal(text: Column) -> Column:
    """Double from text accepted by ``is_decimal_text``; null otherwise."""
    return (F.when(text.rlike(_DECIMAL), strip_space(text).try_cast("double"))  # nearly all fields end here
            .when(text.rlike(_NAN), F.lit(float("nan")))
            .when(text.rlike(_NEG_INF), F.lit(float("-inf")))
            .when(text.rlike(_POS_INF), F.lit(float("inf"))))
