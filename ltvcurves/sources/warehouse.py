"""Pulling extracts from a SQL warehouse over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is stored in the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Run a query in the warehouse and return its rows as a DataFrame.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries, so a large extract does not
    come through one connection. Errors raise instead of being parsed out of
    a reply.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("dbtable", f"({query}) extract_q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    else:
        reader = reader.option("query", query)
    return reader.load()
