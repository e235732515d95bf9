"""Column expressions that validate and convert the text fields of delivered lines.

Every function here returns a `Column` built from Spark's own expressions, so the
parsing stays inside whole-stage code generation and never leaves the JVM.

Field rules shared by all feeds:

* an *epoch-milliseconds* field is an integer: an optional minus and 1 to 15 digits,
  nothing else (no spaces, no fraction);
* a *decimal* field is a number with optional sign, fraction and exponent; spaces
  around it are allowed;
* fields are found by splitting at every single separator character, so two
  separators in a row make an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# An integer of at most 15 digits with an optional minus sign: epoch milliseconds.
EPOCH_MS_PATTERN = r"^-?[0-9]{1,15}\z"

# The number inside a decimal field: sign, digits with an optional fraction, exponent.
DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A whole decimal field: the number with optional spaces around it, no other white space.
DECIMAL_PATTERN = r"^ *" + DECIMAL_NUMBER + r" *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_epoch_ms(c: Column | str) -> Column:
    """True when the text is an epoch-milliseconds integer; false for null."""
    return F.coalesce(_col(c).rlike(EPOCH_MS_PATTERN), F.lit(False))


def is_decimal(c: Column | str) -> Column:
    """True when the text is a decimal number, surrounding spaces allowed; false for null."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(c: Column | str) -> Column:
    """The field as a double when it is a decimal, else null."""
    c = _col(c)
    return F.when(is_decimal(c), F.regexp_extract(c, DECIMAL_NUMBER, 0).try_cast("double"))


def doubles_as_text(schema: StructType) -> StructType:
    """The schema with its top-level doubles as strings, for `decimal_or_null` to convert."""
    text = lambda f: StructField(f.name, StringType(), f.nullable) if isinstance(f.dataType, DoubleType) else f
    return StructType([text(f) for f in schema.fields])


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """The field as a timestamp when it is epoch milliseconds, else null."""
    c = _col(c)
    return F.when(is_epoch_ms(c), F.timestamp_millis(c.try_cast("long")))


def utc_seconds(c: Column | str) -> Column:
    """The field as a timestamp when it is a valid UTC time `yyyy-MM-dd HH:mm:ss`, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def split_fields(c: Column | str, separator: str) -> Column:
    """Split at every single separator; empty fields, trailing ones included, are kept."""
    return F.split(_col(c), _regex_literal(separator), -1)


def field(fields: Column, index: int) -> Column:
    """The index-th field (0-based), null when the line has fewer fields."""
    return F.get(fields, index)


def tokens(c: Column | str) -> Column:
    """Word tokens of a line, as a single-space split of the line without trailing spaces.

    Trailing U+0020 spaces are removed first, then the line is split at every single
    space, so inner double spaces and leading spaces give empty tokens.  An empty line
    gives one empty token, and a line of only spaces gives none.  Case, punctuation,
    tabs and Unicode form are kept as they are.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return F.when((trimmed == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def _regex_literal(separator: str) -> str:
    specials = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in separator)
