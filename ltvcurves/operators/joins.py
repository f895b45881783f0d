"""Join helpers: lookup tables of known size and NULL-aware key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def stored_lookup(df: DataFrame) -> DataFrame:
    """Compute a lookup table once and read it back from the shared folder.

    What is read back has a size in bytes, from which Spark chooses between a
    broadcast and a shuffle join; nothing stays in executor memory.
    """
    folder = run_dir(df.sparkSession, "lookup")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
            null_safe: bool = False) -> DataFrame:
    """Join on same-named key columns, keeping one copy of each key.

    With ``null_safe`` a NULL key matches a NULL key, which is how cohort
    cells treat a missing dimension: as a value of its own.
    """
    keys = list(keys)
    if not null_safe:
        return left.join(right, keys, how)
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in keys])
