"""Fingerprints of whole rows, to tell exact repeats from rows that differ without moving the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_fingerprint(rows: DataFrame, columns: Sequence[str]) -> Column:
    """A 64-bit hash of the columns that is equal exactly for equal rows, NULL equal to NULL.

    Spark's hash passes over NULLs and array bounds, so each column's NULL flag, and for
    arrays also the length and the elements' flags, are hashed along. Columns hold plain
    values or arrays of them. Two different rows agree by chance once in 2^64 pairs.
    """
    parts: list[Column] = [F.lit(len(columns))]
    for name in columns:
        value, kind = F.col(name), rows.schema[name].dataType
        parts += [value, value.isNull()]
        if isinstance(kind, T.ArrayType):
            parts += [F.size(value), F.transform(value, lambda x: x.isNull())]
            kind = kind.elementType
        if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"column {name} holds nested values")
    return F.xxhash64(*parts)
