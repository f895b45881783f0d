"""Running totals over a global order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ltvcurves.session import materialize


def running_total(df: DataFrame, value: str, order: list[str]) -> DataFrame:
    """Add ``before``, the sum of a long column over all earlier rows in the given order.

    Rows are range-partitioned, sorted and summed up inside their partitions; then
    only one total for each partition is added up. The order must tell all rows apart.
    """
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(values), part, np.int64)), pa.array(ends - values)],
                [*batch.schema.names, "part", "before"])
            total = int(ends[-1]) if len(ends) else total

    schema = StructType([*df.schema.fields, StructField("part", LongType()), StructField("before", LongType())])
    summed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(sum_up, schema))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (summed.groupBy("part").agg(F.max(F.col("before") + F.col(value)).alias("total"))
              .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start")))
    return (summed.join(F.broadcast(starts), "part")
            .withColumn("before", F.col("before") + F.col("start")).drop("part", "start"))
