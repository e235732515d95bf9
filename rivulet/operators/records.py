"""Typed records from delivered lines.

Market-data feeds deliver one record per text line.  Three layouts exist:

* quotes, `id,price,epochMs` (time last);
* ticks, `epochMs,symbol,value` (time first);
* trades, `epochMs symbol amount`, separated by single spaces.

All three share one rule: the line is split at every single separator; it is valid
when it has at least three fields, its time field is epoch milliseconds and its
number field a decimal (see `rivulet.functions.parsing`).  Later fields are ignored.
The key field is kept exactly as written: case and spaces make different keys.

`parse_records` keeps the valid lines as typed rows and `reject_lines` returns the
others unchanged, so every line lands in exactly one of the two.  Both are plain
column expressions and work on batch and streaming input alike.

CSV feeds (purchases, customers, CSV ticks) are read by Spark's CSV reader under the
declared schemas below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from rivulet.functions.parsing import (
    decimal_or_null,
    doubles_as_text,
    epoch_ms_to_timestamp,
    field,
    is_decimal,
    is_epoch_ms,
    split_fields,
)


@dataclass(frozen=True)
class LineLayout:
    """Where the key, number and time fields sit in a delimited line, and their names."""

    separator: str
    key_index: int
    key_name: str
    number_index: int
    number_name: str
    time_index: int
    time_name: str
    columns: tuple[str, ...]


# id,price,epochMs: quote lines, the time is the last field.
QUOTES = LineLayout(",", 0, "id", 1, "price", 2, "timeStamp", ("id", "price", "timeStamp"))

# epochMs,symbol,value: tick lines, the time is the first field.
TICKS = LineLayout(",", 1, "symbol", 2, "value", 0, "time", ("time", "symbol", "value"))

# epochMs symbol amount: trade lines separated by single spaces.
TRADES = LineLayout(" ", 1, "symbol", 2, "value", 0, "eventTime", ("eventTime", "symbol", "value"))

# Purchase CSV files, each with its own header line.
PURCHASE_SCHEMA = "transactionId string, customerId string, itemId string, amountPaid double"
# Their fields are exact text: a quote is a character like any other.
PURCHASE_OPTIONS = {"quote": ""}

# Headerless CSV tick files: a UTC time with whole seconds, a symbol and a value.
TICK_CSV_SCHEMA = "time timestamp, symbol string, value double"
TICK_CSV_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC", "quote": ""}


def is_valid_line(value: Column, layout: LineLayout) -> Column:
    fields = split_fields(value, layout.separator)
    return (
        (F.size(fields) >= 3)
        & is_epoch_ms(field(fields, layout.time_index))
        & is_decimal(field(fields, layout.number_index))
    )


def record_columns(value: Column, layout: LineLayout) -> dict[str, Column]:
    """The typed key, number and time columns of a line (null where a field is bad)."""
    fields = split_fields(value, layout.separator)
    return {
        layout.key_name: field(fields, layout.key_index),
        layout.number_name: decimal_or_null(field(fields, layout.number_index)),
        layout.time_name: epoch_ms_to_timestamp(field(fields, layout.time_index)),
    }


def parse_records(
    lines: DataFrame,
    layout: LineLayout,
    *,
    keep: tuple[str, ...] = (),
    value_col: str = "value",
    on_error: str = "drop",
) -> DataFrame:
    """Typed records of the valid lines, with the `keep` columns carried in front.

    `on_error="drop"` leaves invalid lines out (see `reject_lines` for them);
    `on_error="fail"` stops the job at the first invalid line instead.
    """
    value = F.col(value_col)
    parsed = record_columns(value, layout)
    valid = is_valid_line(value, layout)
    if on_error == "fail":
        guard = F.when(~valid, F.raise_error(F.concat(F.lit("invalid line: "), value))).otherwise(F.lit(True))
        return lines.where(guard).select(*keep, *[parsed[c].alias(c) for c in layout.columns])
    if on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return lines.where(valid).select(*keep, *[parsed[c].alias(c) for c in layout.columns])


def reject_lines(lines: DataFrame, layout: LineLayout, *, value_col: str = "value") -> DataFrame:
    """The lines that do not parse, exactly as delivered: `file_name, value`."""
    return lines.where(~is_valid_line(F.col(value_col), layout)).select("file_name", value_col)


def csv_fields(value: Column, schema: str, options: dict[str, str] | None = None) -> Column:
    """A CSV line parsed under a declared schema, as a struct (bad fields become null)."""
    declared = StructType.fromDDL(schema)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in doubles_as_text(declared))
    record = F.from_csv(value, fields, {"mode": "PERMISSIVE", **(options or {})})
    typed = lambda f: decimal_or_null(record[f.name]) if isinstance(f.dataType, DoubleType) else record[f.name]
    return F.struct(*(typed(f).alias(f.name) for f in declared.fields))


def purchase_records(lines: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Purchases from archived CSV lines: exact text, null when empty, and the amount as a double.

    `amount` is the number as written, for exact sums.  Header lines are left out.
    """
    fields = split_fields("value", ",")
    text = {name: F.nullif(field(fields, k), F.lit("")) for k, name in enumerate(("transactionId", "customerId", "itemId"))}
    paid = field(fields, 3)
    amount = F.when(is_decimal(paid), F.trim(paid))
    return lines.where("line_no > 1").select(
        *keep, *[c.alias(name) for name, c in text.items()], decimal_or_null(paid).alias("amountPaid"), amount.alias("amount")
    )


def amount_is_usable(value: Column) -> Column:
    """True when a purchase line's fourth field is a decimal amount."""
    return is_decimal(field(split_fields(value, ","), 3))


def accepted_and_rejected(lines: DataFrame, layout: LineLayout, *, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The typed records of a feed, and its lines that do not parse, for a job that sets them aside."""
    return parse_records(lines, layout, keep=keep), reject_lines(lines, layout)
