"""Pack documents into token sequences of fixed length along a space-filling curve.

Each document's hashed token vector is projected to a few dimensions and its
direction is numbered along a Hilbert curve. Documents are laid end to end in
curve order and cut at every sequence length, so that neighbouring documents
share sequences and only the very last sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.llm.hilbert import hilbert_index
from ltvcurves.llm.ordering import running_total
from ltvcurves.llm.texts import text_slices
from ltvcurves.llm.tokens import WordTokenizer
from ltvcurves.session import run_dir

DIMENSIONS, BITS = 4, 12
END_ID = 2


@cache
def token_directions() -> np.ndarray:
    """A random direction for each of 65,536 token ids, always the same ones."""
    return np.random.default_rng(0).standard_normal((1 << 16, DIMENSIONS))


def curve_index(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hilbert index of each document's projected token vector; ``ends`` cuts ``ids`` into documents."""
    sums = np.add.reduceat(np.take(token_directions(), ids & 0xFFFF, axis=0), np.r_[0, ends[:-1]], axis=0)
    unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return hilbert_index(np.minimum((unit + 1) * 2 ** (BITS - 1), 2 ** BITS - 1).astype(np.int64), BITS)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, the place on the curve, the number of ids and the packed ids, ``end_id`` last."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)  # freed with its tables when the task ends
        end = words.pack([end_id])
        for batch in text_slices(batches, "text", 1_000_000):
            packed = [ids + end for ids in words.encode(batch.column("text").to_pylist())]
            counts = np.array([len(ids) for ids in packed], np.int64) // words.id_type.itemsize
            ids = np.frombuffer(b"".join(packed), words.id_type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(curve_index(ids, np.cumsum(counts))), pa.array(counts), pa.array(packed, pa.binary())],
                ["doc_id", "curve", "doc_tokens", "packed"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, curve long, doc_tokens long, packed binary")


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``docs`` needs doc_id and text; other columns are ignored. A document's ids are those of its whole text, then ``end_id``; a null or empty
    text has the end id alone. ``start`` is the piece's place in its document,
    ``offset`` its place in its sequence, and ``ids`` holds its ids as
    little-endian unsigned 32-bit integers. All sequences but the last are full.
    Equal documents follow each other by doc_id, repeated rows are packed each. No
    documents give no rows.

    Documents are tokenized once, into a table in the shared folder; sorting moves
    only ids and counts, not texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    folder = run_dir(spark, "tokens")
    tokenize(docs, definition, end_id).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    places = running_total(tokens.select("doc_id", "row", "curve", "doc_tokens"), "doc_tokens", ["curve", "doc_id", "row"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, counts = (batch.column(c).to_numpy() for c in ("before", "doc_tokens"))
            first = before // sequence_tokens
            pieces = (before + counts - 1) // sequence_tokens - first + 1
            row = np.repeat(np.arange(len(counts)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * sequence_tokens, before[row])
            length = np.minimum((sequence + 1) * sequence_tokens, (before + counts)[row]) - begin
            start = begin - before[row]
            packed = batch.column("packed")
            for a in range(0, len(row), 2_000):
                part = slice(a, a + 2_000)
                ids = [np.frombuffer(packed[r].as_buffer(), f"<u{len(packed[r].as_buffer()) // c}")[s:s + n].astype("<u4").tobytes()
                       for r, s, n, c in zip(row[part].tolist(), start[part].tolist(), length[part].tolist(), counts[row[part]].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row[part])), *map(pa.array, (start[part], length[part])), pa.array(ids, pa.binary()),
                     *map(pa.array, (counts[row[part]], sequence[part], (begin % sequence_tokens)[part]))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return (tokens.select("row", "doc_id", "doc_tokens", "packed").join(places.select("row", "before"), "row")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The finished sequences: sequence_id, ids (packed 32-bit) and the doc_id of each piece, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.concat(F.lit(b""), F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b))).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
