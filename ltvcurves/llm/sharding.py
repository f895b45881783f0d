"""Deal documents into shards along a Hilbert curve over their metadata.

Each metadata dimension is quantised at its own quantiles, the grid cells are
numbered along a Hilbert curve, and the documents in curve order are cut into
runs of equal length. A shard then covers a small range of *every* dimension, so
readers that filter on any of them can skip most shards by their min/max
statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from ltvcurves.llm.hilbert import hilbert_index
from ltvcurves.llm.ordering import running_total

DIMENSIONS = ("lang", "source", "n_chars")
RECORD_OVERHEAD = 16  # bytes a stored document takes besides its text


def quantile_cuts(docs: DataFrame, column: str, cells: int) -> list:
    """At most ``cells`` values, the last ones of nearly equal parts of a column's documents, in order.

    Numbers, dates and times are cut at quantiles from a sketch of fixed size. Spark has
    none for texts, so their distinct values are counted and ranked.
    """
    known = docs.where(F.col(column).isNotNull())
    if not isinstance(docs.schema[column].dataType, (StringType, BooleanType)):
        shares = [i / cells for i in range(1, cells)]
        return sorted(set(known.agg(F.percentile_approx(column, shares, 10_000)).first()[0] or []))
    counts = known.groupBy(column).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    cell = F.expr(f"before * {cells} div {total}")
    last = running_total(counts, "n", [column]).groupBy(cell.alias("cell")).agg(F.max(column).alias("value"))
    return sorted(r["value"] for r in last.collect())[:cells - 1]


def grid_cell(column: str, cuts: list) -> Column:
    """The number of cut points below a value, so that a cut point ends its cell; 0 for null."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(column))), F.lit(0)) if cuts else F.lit(0)


def curve_order(docs: DataFrame, dimensions: tuple[str, ...], bits: int) -> DataFrame:
    """Add ``curve_index``, the document's cell along the Hilbert curve."""
    cells = [grid_cell(d, quantile_cuts(docs, d, 2 ** bits)).alias(f"cell_{i}") for i, d in enumerate(dimensions)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for points in batches:
            yield pd.Series(hilbert_index(points.to_numpy(), bits))

    return docs.withColumn("curve_index", F.pandas_udf(place, "long")(F.struct(*cells)))


def assign_shards(docs: DataFrame, n_shards: int, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = 5,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the columns to ``keep``, curve_index, shard (from 0) and slot (its place there).

    ``docs`` needs doc_id and the dimensions, which may be numbers, dates, times, texts
    or booleans; other columns are ignored. Shards
    differ by at most one document, also when most documents share one cell: ties
    on the curve are ordered by doc_id, repeated rows are dealt each. Null metadata
    share the lowest cell. With fewer documents than shards some shards stay empty; no documents give no rows.
    """
    axes, kept = ([f"{kind}_{i}" for i in range(len(names))] for kind, names in (("axis", dimensions), ("kept", keep)))
    narrow = docs.select("doc_id", *[F.col(c).alias(name) for c, name in zip((*dimensions, *keep), (*axes, *kept), strict=True)])
    placed = curve_order(narrow, tuple(axes), bits).select("doc_id", *kept, "curve_index", F.lit(1).cast("long").alias("one"))
    ranked = running_total(placed, "one", ["curve_index", "doc_id"])
    total = ranked.count()
    shard = F.expr(f"before * {n_shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return (ranked.withColumn("shard", shard.cast("int"))
            .select("doc_id", *[F.col(name).alias(c) for c, name in zip(keep, kept, strict=True)], "curve_index", "shard", (F.col("before") - start).alias("slot")))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents as Parquet, one folder per shard, in curve order inside it."""
    (docs.join(shards.select("doc_id", "shard", "slot"), "doc_id")
     .repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards with equal numbers of rows, with each text's size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    facts = docs.withColumns({"size": (F.octet_length(text) + RECORD_OVERHEAD).cast("long"), "text_crc32": F.crc32(text)})
    return assign_shards(facts, 40, keep=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")
