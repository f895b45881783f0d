"""Judge urls by host and path rules with a cascade of Bloom filters.

A url can only match a rule that equals one of a few *candidate keys*: a suffix
of its host joined with a prefix of its path. All candidate keys of the corpus
form the key universe. A first Bloom filter encodes the listed rules; a second
one encodes the keys of the universe that the first wrongly accepts; a third one
the rules that the second wrongly accepts, and so on until no error is left.
Membership is then exact for every key of the universe, and judging a page needs
the small filters only, no join with the rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host (with its subdomains), path prefix, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


@dataclass(frozen=True)
class BloomFilter:
    """Bits of one filter; keys are given as two 64-bit hashes."""

    words: np.ndarray
    n_bits: int
    n_hashes: int
    seed: int

    def positions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bit positions per key, one row for each hash function."""
        step = b.astype(np.uint64) | np.uint64(1)
        steps = np.arange(1, self.n_hashes + 1, dtype=np.uint64)[:, None] + np.uint64(self.seed * 64)
        mixed = a.astype(np.uint64)[None, :] + steps * step[None, :]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.n_bits)

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.positions(a, b)
        bits = (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)
        return bits.all(axis=0)


def build_filter(keys: DataFrame, n_keys: int, error: float, seed: int) -> BloomFilter:
    """A Bloom filter over the hash pairs (a, b) of ``keys``; its bits are set on the executors."""
    n_bits = max(64, math.ceil(n_keys * math.log2(1 / error) / math.log(2)))
    empty = BloomFilter(np.zeros(0, np.uint64), n_bits, max(1, round(math.log2(1 / error))), seed)

    def set_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(empty.positions(batch["a"].to_numpy(), batch["b"].to_numpy()))
            word = (at >> np.uint64(6)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pd.DataFrame({"word": word[first], "bits": bits.view(np.int64)})

    rows = (keys.mapInPandas(set_bits, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).collect())
    words = np.zeros(n_bits // 64 + 1, np.int64)
    for row in rows:
        words[row.word] = row.bits
    return BloomFilter(words.view(np.uint64), n_bits, empty.n_hashes, seed)


def cascade_contains(levels: list[BloomFilter], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that rejects it decides."""
    listed = np.full(len(a), len(levels) % 2 == 1)
    open_ = np.arange(len(a))
    for i, level in enumerate(levels):
        inside = level.contains(a[open_], b[open_])
        listed[open_[~inside]] = i % 2 == 1
        open_ = open_[inside]
    return listed


def accepted(keys: DataFrame, level: BloomFilter) -> DataFrame:
    """The hash pairs of ``keys`` that one filter accepts."""
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[level.contains(batch["a"].to_numpy(), batch["b"].to_numpy())]

    return keys.mapInPandas(test, "a long, b long")


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe``.

    Both frames hold hash pairs (a, b). The first filter's error rate is set so
    that about as many false positives remain as there are listed keys, which
    bounds the size of the whole cascade by the size of the list.
    """
    inside = materialize(listed.select("a", "b").distinct())
    n_inside = inside.count()
    if n_inside == 0:
        return []
    n_universe = universe.agg(F.approx_count_distinct("a")).first()[0]
    error = min(0.5, max(2.0 ** -30, n_inside / (math.sqrt(2) * max(1, n_universe))))
    levels = [build_filter(inside, n_inside, error, 0)]
    outside = materialize(accepted(universe.select("a", "b"), levels[0]).distinct().join(inside, ["a", "b"], "left_anti"))
    encode, other = outside, inside
    while n_encode := encode.count():
        levels.append(build_filter(encode, n_encode, 0.5, len(levels)))
        encode, other = materialize(accepted(other, levels[-1])), encode
    return levels


def split_url(pages: DataFrame) -> DataFrame:
    """page_id with the url's host (A-Z in lower case) and path; both empty without ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", parts, i), F.lit(""))
    return pages.select("page_id", F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))


def hashes(key) -> list:
    return [F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit("second")).alias("b")]


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page: that of the longest rule fitting its url, else ``default``.

    ``pages`` needs page_id and url; ``rules`` needs host, path and verdict
    (allow or block). A rule fits its host and all subdomains when the url's path
    starts with the rule's path. Other columns are ignored. A null url, or one
    without ``://``, has an empty host and path. Rules with a null field are
    ignored; a key listed both ways counts as block. Of two fitting rules that are
    equally long, host and path together, the one with the longer host wins. Repeated pages are judged
    each. No pages give no rows, no rules give every page the default.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
    key = F.concat("host", "path")
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    shapes.sort()  # of equally long keys the last one wins, which has the longer host
    urls = split_url(pages)
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    candidates = F.array(*[
        F.when(F.length("path") >= s.length, F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.length)))
        for s in shapes])
    urls = urls.withColumn("keys", F.array_distinct(F.array_compact(candidates)))
    listed = rules.select(*hashes(key))
    blocked = rules.where("verdict = 'block'").select(*hashes(key))
    universe = urls.select(F.explode("keys").alias("key")).select(*hashes(F.col("key")))
    in_rules, in_blocked = build_cascade(listed, universe), build_cascade(blocked, listed)

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for a, b, length in batches:
            sizes = a.map(len).to_numpy(np.int64)
            row = np.repeat(np.arange(len(a)), sizes)
            a, b, length = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (a, b, length))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(cascade_contains(in_rules, a, b))
            hit = hit[np.lexsort((length[hit], row[hit]))]
            best = hit[np.r_[row[hit][1:] != row[hit][:-1], True][: len(hit)]]
            at, block = np.full(len(sizes), -1), np.zeros(len(sizes), bool)
            at[row[best]] = place[best]
            block[row[best]] = cascade_contains(in_blocked, a[best], b[best])
            yield pd.DataFrame({"at": at, "block": block})

    judged = F.pandas_udf(judge, "at int, block boolean")(
        F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit("second"))),
        F.transform("keys", F.length))
    return urls.withColumn("judged", judged).select(
        "page_id", "host", "path",
        F.when(F.col("judged.at") >= 0, F.get("keys", F.col("judged.at"))).alias("rule"),
        F.when(F.col("judged.at") < 0, F.lit(default)).when(F.col("judged.block"), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the crawl judged by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
