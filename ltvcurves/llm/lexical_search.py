"""Rank all documents for each of many short texts by the terms that they share.

One automaton holds the terms of all items, each between two separators, so that it
finds whole terms only. It runs over every document's text and counts how often each
term occurs; no index of the documents is built. The counts are then weighted and
added up for the items that hold the terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvcurves.llm.texts import LETTERS_AND_DIGITS, text_slices
from ltvcurves.session import run_dir

BLOCK_CHARS = 1_000_000  # characters of items that one automaton holds
SCAN_BYTES = 1 << 20  # the automaton takes long texts in stretches of about this size
CELLS = 2_000_000  # scores of documents for items held at once
COUNT_SCHEMA = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def item_terms(text: str | None) -> set[bytes]:
    """The distinct terms of an item, as UTF-8 in lower case (A-Z only)."""
    return set((text or "").encode().translate(LETTERS_AND_DIGITS).split())


class TermCounter:
    """Counts the occurrences of given terms in many texts at once."""

    def __init__(self, terms: list[bytes]):
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.n_terms = len(terms)

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Place and number of every term found. Neighbours share the separator between them."""
        found, begin = [], 0
        while begin < len(data) - 1:
            end = data.find(b" ", min(begin + SCAN_BYTES, len(data) - 1))
            hits = chain.from_iterable(self.automaton.iter(data[begin:end + 1].decode("latin-1")))
            found.append(np.fromiter(hits, np.int64).reshape(-1, 2) + [begin, 0])
            begin = end
        place, term = np.concatenate(found).T if found else np.zeros((2, 0), np.int64)
        return place, term

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text; then text, term and occurrences of the given terms found."""
        parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *parts, b""]).translate(LETTERS_AND_DIGITS)
        ends = np.cumsum([len(part) + 1 for part in parts])
        letters = np.frombuffer(data, np.uint8) != 0x20
        total = np.searchsorted(np.flatnonzero(letters[1:] & ~letters[:-1]), ends)
        place, term = self.scan(data)
        pairs, counts = np.unique(np.searchsorted(ends, place) * self.n_terms + term, return_counts=True)
        return np.diff(np.r_[0, total]), pairs // self.n_terms, pairs % self.n_terms, counts


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, the number of all its terms, and which of the given terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(shared.value)
        for batch in text_slices(batches, "text"):
            total, text, term, counts = counter.count(batch.column("text"))
            offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, COUNT_SCHEMA)


class TopDocuments:
    """The best documents of each item so far: highest score first, then smallest doc_id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc_id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        item, doc_id = np.r_[self.item, item], np.r_[self.doc_id, doc_ids[row]]
        score = np.r_[self.score, scores[row, item[len(self.item):]]]
        order = np.lexsort((doc_id, -score, item))
        item, doc_id, score = item[order], doc_id[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[rank == self.k - 1]] = score[rank == self.k - 1]
        best = rank < self.k
        self.item, self.doc_id, self.score = item[best], doc_id[best], score[best]


def score_batch(batch: pa.RecordBatch, weights: np.ndarray, holders: list[np.ndarray], n_items: int,
                documents: int, all_terms: int) -> np.ndarray:
    """Integer scores of a batch of :func:`count_terms` for all items."""
    lengths = batch.column("n_terms").to_numpy()
    terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
    row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
    damping = 10 + 90 * lengths * documents // all_terms
    values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[row]))
    scores = np.zeros((batch.num_rows, n_items), np.int64)
    order = np.argsort(terms, kind="stable")
    cuts = np.flatnonzero(np.diff(terms[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        scores[row[group][:, None], holders[terms[group[0]]]] += values[group][:, None]
    return scores


def rank_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """The ranking for a bounded number of items, given as item_id and terms."""
    spark, ids = docs.sparkSession, list(items)
    terms = sorted(set().union(*items.values()))
    number = {term: i for i, term in enumerate(terms)}
    postings: list[list[int]] = [[] for _ in terms]
    for place, item_id in enumerate(ids):
        for term in items[item_id]:
            postings[number[term]].append(place)
    folder = run_dir(spark, "term-counts")
    count_terms(docs, terms).write.parquet(folder)
    counted = spark.read.schema(COUNT_SCHEMA).parquet(folder)
    documents, all_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    shared = spark.sparkContext.broadcast((weights, [np.array(p) for p in postings]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = TopDocuments(len(ids), k)
        rows = max(1, CELLS // len(ids))
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                top.add(part.column("doc_id").to_numpy(), score_batch(part, *shared.value, len(ids), documents, all_terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[top.item]), pa.array(top.doc_id), pa.array(top.score)], ["item_id", "doc_id", "score"])

    return counted.where("n_terms > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score (above 0).

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. A rare term counts more than a frequent one, further occurrences in
    one document count less and less, and less in long documents. Equal scores go by
    doc_id. Null texts have no terms. Texts that share an item_id make one item;
    repeated document rows are ranked each; rows without an id are left out. Items
    that share no term with a document have no rows.

    Items are taken in blocks of bounded size, each a pass over the documents. Every
    task keeps its own ``k`` best, so only these meet in the final ranking.
    """
    docs = docs.where("doc_id is not null")
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        held: dict[int, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held.setdefault(item_id, set()).update(item_terms(text))
        if any(held.values()):
            found = found.unionAll(rank_block(docs, held, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the corpus that fit each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
