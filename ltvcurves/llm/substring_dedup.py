"""Remove passages that an earlier document holds already.

A passage counts as repeated from a fixed number of consecutive words on. Every
window of that many words is hashed; the windows are dealt into parts by hash,
where the first document of each is found, and each document then drops the words
covered by windows that some earlier document has too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ltvcurves.llm.parts import FIELDS, PART_SCHEMA, deal, gather, gather_documents, hash_part, to_batch
from ltvcurves.llm.texts import Words, scramble, text_slices

WINDOW_WORDS = 13
HASH_BYTES = 7  # of a window's hash within its part
PART_BYTES = 24_000_000  # of text whose windows make up one part
ADDED = {"n_words": LongType(), "n_removed": LongType(), "kept": StringType()}


def text_windows(texts: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, and for every window inside one text the text's number and the place of its first word."""
    words = Words(texts)
    counts = np.diff(np.r_[0, words.ends])
    windows = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    place = np.arange(len(text)) + np.repeat(words.ends - counts - np.cumsum(windows) + windows, windows)
    return words, text, place


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and keys, the hashes of its windows that a document with a smaller doc_id has too."""
    parts = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 8

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each distinct window of a batch once, with its first document; later ones are known to repeat."""
        for batch in text_slices(batches, "text"):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            words, text, place = text_windows(batch.column("text"), size)
            doc_ids, keys = batch.column("doc_id").to_numpy(), words.windows(size)[place]
            part = hash_part(keys, parts)
            order = np.argsort(keys, kind="stable")
            same = keys[order[1:]] == keys[order[:-1]]
            start = np.maximum.accumulate(np.where(np.r_[True, ~same][: len(order)], np.arange(len(order)), 0))
            again = np.zeros(len(keys), bool)
            again[order] = doc_ids[text[order]] > doc_ids[text[order[start]]]
            known = deal(part[again], text[again], doc_ids, keys[again], HASH_BYTES)
            # Known repeats pass through groups of their own, numbered below 0 and spread by a hash of the first document.
            spread = int(scramble(doc_ids[:1].astype(np.uint64))[0] >> np.uint64(2)) if known else 0
            yield to_batch([(-1 - p - spread, *rest) for p, *rest in known]
                           + deal(part[~again], text[~again], doc_ids, keys[~again], HASH_BYTES))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Find the windows of one part that repeat, and deal them out by document."""
        doc_ids, sizes, keys = gather(rows, HASH_BYTES)
        run = np.repeat(np.arange(len(doc_ids)), sizes)
        if rows["part"].iloc[0] >= 0:
            owner, order = doc_ids[run], np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]])
            again = np.zeros(len(keys), bool)
            again[order] = owner[order] > np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.r_[first, len(order)]))
            run, keys = run[again], keys[again]
        return pd.DataFrame(deal(hash_part(doc_ids[run], parts), run, doc_ids, keys, HASH_BYTES), columns=FIELDS.names)

    return (docs.mapInArrow(send, PART_SCHEMA).groupBy("part").applyInPandas(compare, PART_SCHEMA)
            .groupBy("part").applyInPandas(lambda rows: gather_documents(rows, HASH_BYTES), "doc_id long, keys binary"))


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """All documents with their columns and n_words, n_removed and kept, the kept words joined by single spaces.

    ``docs`` needs doc_id (unique) and text; columns named like the added ones are
    replaced, rows without doc_id left out. Words are the runs between ASCII white
    space, compared as they are. A word goes when it lies in ``size`` consecutive
    words that also occur in a document with a smaller doc_id; repeats inside one
    document stay. A null or empty text has no words. No documents give no rows.
    """
    docs = docs.where("doc_id is not null").drop(*ADDED)
    repeats = repeated_windows(docs.select("doc_id", "text"), size).withColumnRenamed("keys", "kept")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, hashes = batch.column("text"), batch.column("kept").to_pylist()
            words, text, place = text_windows(texts, size)
            keys = words.windows(size)[place] & np.uint64((1 << 8 * HASH_BYTES) - 1)
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            covered = np.zeros(len(words.hashes) + 1, np.int64)
            for i, found in enumerate(hashes):
                if found:
                    own = slice(bounds[i], bounds[i + 1])
                    hit = place[own][np.isin(keys[own], np.frombuffer(found, np.uint64))]
                    np.add.at(covered, hit, 1)
                    np.add.at(covered, hit + size, -1)
            kept = np.cumsum(covered[:-1]) == 0
            begin = np.r_[0, words.ends[:-1]]
            total = np.r_[0, np.cumsum(~kept)]
            removed = total[words.ends] - total[begin]
            split = [(t or "").encode().split() for t in texts.to_pylist()]
            left = [b" ".join(compress(w, kept[a:b].tolist()) if n else w)
                    for w, a, b, n in zip(split, begin.tolist(), words.ends.tolist(), removed.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns("kept").columns, pa.array(words.ends - begin), pa.array(removed), pa.array(left, pa.binary()).cast(pa.string())],
                [*names, *ADDED])

    added = [StructField(name, kind) for name, kind in ADDED.items()]
    return docs.join(repeats, "doc_id", "left").select(*docs.columns, "kept").mapInArrow(cut, StructType([*docs.schema.fields, *added]))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 13 or more words that an earlier one holds, as checksums of what is kept."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
