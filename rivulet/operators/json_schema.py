"""The schema of JSON lines, inferred over all of them by one distributed aggregate.

Names are told apart by case.  Whole numbers are `bigint`, other numbers `double`; a key
with values of several kinds is a `string`, as is one that is only ever null.  Of a key that
a line repeats, the last value counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def is_json_object(value: Column) -> Column:
    """Whether the text is one complete JSON object and nothing else."""
    # Text after the object breaks an array or an object around it, or adds to what they hold.
    listed, held = F.concat(F.lit("["), value, F.lit("]")), F.concat(F.lit('{"":'), value, F.lit("}"))
    alone = (F.json_array_length(listed) == 1) & (F.size(F.json_object_keys(held)) == 1)
    # These functions let single quotes pass, which this reader refuses.
    refused = F.from_json(value, "refused string", {"columnNameOfCorruptRecord": "refused", "allowSingleQuotes": "false"})["refused"]
    return F.coalesce(F.ltrim(value).startswith("{") & alone & refused.isNull(), F.lit(False))


def infer_schema(lines: DataFrame, column: str = "value") -> StructType:
    """The schema of the lines that are JSON objects, fields sorted by name, upper case first."""
    conf = lines.sparkSession.conf
    before = conf.get(REPEATED_KEYS, None)
    conf.set(REPEATED_KEYS, "true")
    try:
        objects = lines.where(is_json_object(F.col(column)))
        found = objects.select(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    finally:
        conf.unset(REPEATED_KEYS) if before is None else conf.set(REPEATED_KEYS, before)
    # An object is a struct in Spark's type syntax; quoted names are left as they are.
    text = re.sub(r"(`(?:[^`]|``)*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", found)
    kind = _column_type(DataType.fromDDL(text))
    return kind if isinstance(kind, StructType) else StructType()


def _column_type(kind: DataType) -> DataType | None:
    """The type of a column for these values; None for objects that never have a key."""
    if isinstance(kind, StructType):
        fields = [StructField(field.name, inner) for field in kind.fields if (inner := _column_type(field.dataType))]
        return StructType(sorted(fields, key=lambda field: field.name)) if fields else None
    if isinstance(kind, ArrayType):
        inner = _column_type(kind.elementType)
        return inner and ArrayType(inner)
    if isinstance(kind, (LongType, BooleanType)):
        return kind
    return DoubleType() if kind.typeName() in ("decimal", "double", "float") else StringType()


def parse_objects(value: Column, schema: StructType, declared: StructType | None = None) -> Column:
    """The object's fields as a struct whose names differ by more than case.

    Spark can't tell columns apart by case unless told to, so of names that differ by case
    alone, only one stays as it is, a `declared` one first; the others get a number.
    """
    return F.from_json(value, schema).cast(_distinct_names(schema, declared))


def _distinct_names(kind: DataType, declared: DataType | None) -> DataType:
    if isinstance(kind, ArrayType):
        return ArrayType(_distinct_names(kind.elementType, declared.elementType if isinstance(declared, ArrayType) else None))
    if not isinstance(kind, StructType):
        return kind
    known = {field.name: field.dataType for field in declared.fields} if isinstance(declared, StructType) else {}
    taken, names = {name.lower() for name in kind.names}, {}
    for name in sorted(kind.names, key=lambda name: name not in known):
        free, number = name, 2
        while free.lower() in (taken if number > 2 else {used.lower() for used in names.values()}):
            free, number = f"{name}_{number}", number + 1
        names[name] = free
        taken.add(free.lower())
    return StructType([StructField(names[field.name], _distinct_names(field.dataType, known.get(field.name))) for field in kind.fields])
