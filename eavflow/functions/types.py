"""Type family names, as stored in the attribute registry."""

from __future__ import annotations

from pyspark.sql import types as T

# Family names a fact value can hold, keyed by Spark type class.
_FAMILIES = {
    T.DecimalType: "decimal",
    T.LongType: "long",
    T.IntegerType: "integer",
    T.ShortType: "short",
    T.ByteType: "byte",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.StringType: "string",
    T.VarcharType: "string",
    T.CharType: "string",
    T.BooleanType: "boolean",
    T.DateType: "date",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp_ntz",
}

_REJECTED = (T.StructType, T.ArrayType, T.MapType, T.BinaryType, T.DayTimeIntervalType,
             T.YearMonthIntervalType, T.CalendarIntervalType, T.NullType)


def dtype_family(dt: T.DataType) -> str:
    """Registry type name of a Spark type: decimal of any precision is 'decimal', bigint 'long'."""
    for cls, name in _FAMILIES.items():
        if isinstance(dt, cls):
            return name
    return dt.typeName()


def is_loadable(dt: T.DataType) -> bool:
    """True for atomic types whose cells render as a fact value."""
    return not isinstance(dt, _REJECTED) and any(isinstance(dt, c) for c in _FAMILIES)
