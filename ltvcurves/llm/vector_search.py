"""Exact search for the nearest vectors by inner product, with pairs of cover trees."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvcurves.llm.cover_tree import top_products

BLOCK_ROWS = 4_096


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and the vector's components times ``scale``, rounded down; unusable vectors are left out."""
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("vec_id").isNotNull() & usable).select("vec_id", scaled.alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def search_blocks(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    width = max((len(v) for side in (queries, data) for v in side["vector"]), default=0)
    found = top_products(matrix(queries["vector"], width), queries["vec_id"].to_numpy(), matrix(data["vector"], width), data["vec_id"].to_numpy(), k)
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_neighbours(embeddings: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank (from 1), vec_id and score.

    ``embeddings`` needs vec_id and embedding; other columns are ignored.
    ``is_query`` marks the rows to search for. The score is the inner product of
    the vectors' whole components. Null vectors and those with null or non-finite
    components take no part; shorter vectors count as filled up with zeros. Ties
    go to the smaller vec_id, a repeated row is found as often as it occurs, and
    fewer than ``k`` other rows give fewer ranks. No rows give none.

    Queries and data are dealt into blocks of bounded size by a hash of vec_id, and
    each pair of blocks is searched in a task of its own.
    """
    data = whole_vectors(embeddings, scale)
    queries = whole_vectors(embeddings.where(is_query), scale)
    n_data, n_queries = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (data, queries))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.select("*", block(n_data).alias("data_block"), every(n_queries).alias("query_block"))
    queries = queries.select("*", block(n_queries).alias("query_block"), every(n_data).alias("data_block"))
    pair = ["query_block", "data_block"]
    found = queries.groupBy(*pair).cogroup(data.groupBy(*pair)).applyInPandas(
        lambda q, d: search_blocks(q, d, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, over all embeddings."""
    return top_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)
