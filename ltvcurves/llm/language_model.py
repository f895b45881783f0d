"""Score documents with a stupid-backoff model of word sequences counted on the same corpus.

A word after some context words scores count(context and word) / count(context) if the
corpus has both together more than once, else the backoff factor times its score after
one context word less, in the end its share of all words. Sequences are known by 64-bit
hashes, and no task holds the counts of a whole corpus: texts are hashed in blocks, every
block sends its distinct sequences to parts by hash, and each part sums them up and
returns to the blocks the counts of what they asked for. So a frequent sequence costs a
part no more than one entry for each block. The blocks themselves lie in the shared
folder, a file each, and are read where they are needed; only sequences and counts travel.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.llm.texts import BASE, Words, scramble, text_slices
from ltvcurves.session import materialize, run_dir

ORDER = 3  # words in the longest sequences that are counted
BACKOFF = 0.4
BLOCK_WORDS = 4_000_000
PART_KEYS = 3_000_000
BLOCKS = pa.schema([("block", pa.string()), ("n_words", pa.int64()), ("n_texts", pa.int64())])
ENTRIES = pa.schema([("part", pa.int64()), ("block", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())])


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers, with all their first bytes together, then all their second ones and so on."""
    return zstandard.ZstdCompressor(1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def restore(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def write_block(folder: str, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Store doc_ids, numbers of words and word hashes of some texts in a new file; returns its row of ``BLOCKS``.

    Frequent words get small codes. A task that runs again writes files of its own.
    """
    doc_ids, sizes, words = map(np.concatenate, zip(*texts, strict=True))
    vocabulary, place, counts = np.unique(words, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    codes = np.empty(len(order), np.uint32)
    codes[order] = np.arange(len(order), dtype=np.uint32)
    # Equally frequent words stay in the order of their hashes, so most differences are small.
    steps = np.diff(vocabulary[order], prepend=np.uint64(0))
    fields = {"doc_ids": doc_ids, "sizes": sizes, "vocabulary": steps, "codes": codes[place]}
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pyarrow.parquet.write_table(pa.table({k: pa.array([squeeze(v)], pa.binary()) for k, v in fields.items()}), f"{path}/{name}",
                                filesystem=store, compression="none", use_dictionary=False, write_statistics=False)
    row = [f"{folder}/{name}", len(words), np.count_nonzero(sizes)]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS, strict=True)], schema=BLOCKS)


def read_block(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The doc_ids, numbers of words and word hashes of a stored block."""
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    row = pyarrow.parquet.read_table(path, filesystem=store).to_pylist()[0]
    hashes = np.cumsum(restore(row["vocabulary"], np.uint64), dtype=np.uint64)
    return restore(row["doc_ids"], np.int64), restore(row["sizes"], np.int64), hashes[restore(row["codes"], np.uint32)]


def text_starts(sizes: np.ndarray) -> np.ndarray:
    """The places of the first words of texts, given their numbers of words."""
    return (np.cumsum(sizes) - sizes)[sizes > 0]


def sequences(words: np.ndarray, begin: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Hashes of the last word, the last two and so on up to ``order``, at each word; texts begin after blanks."""
    keys = words
    yield keys
    for length in range(2, order + 1):
        keys = scramble((before(keys, begin, 0) + np.uint64(length)) * np.uint64(BASE) + words)
        yield keys


def before(values: np.ndarray, begin: np.ndarray, first: int) -> np.ndarray:
    """The value of the word before each word, and ``first`` where a text begins."""
    shifted = np.roll(values, 1)
    shifted[begin] = first
    return shifted


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per document: doc_id, n_words, log_score (the sum over its words) and perplexity.

    ``docs`` needs doc_id and text; other columns are ignored, as are rows without
    doc_id, and rows that share one count as parts of one document. Words are compared
    with A-Z in lower case. A text without words, or a null one, has 0 words and null
    scores. Copies of a document count as often as they occur. No documents give no
    rows. A word is judged by up to ``order`` - 1 words before it.
    """
    folder = run_dir(docs.sparkSession, "language-model")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"), fold_case=True)
            texts.append((batch.column("doc_id").to_numpy().astype(np.int64), np.diff(np.r_[0, words.ends]), words.hashes))
            held += len(words.hashes)
            if held >= BLOCK_WORDS:
                yield write_block(folder, texts)
                texts, held = [], 0
        if texts:
            yield write_block(folder, texts)

    # Computed once, since the counts that come back must meet the very blocks that asked for them.
    blocks = materialize(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(pack, "block string, n_words long, n_texts long"))
    n_blocks, total, n_texts = (int(n or 0) for n in blocks.agg(F.count("*"), F.sum("n_words"), F.sum("n_texts")).first())
    parts = total // PART_KEYS + 8  # for each length of sequences
    limits = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send the distinct sequences of each block, in order, to the parts that count them; one without words asks for nothing."""
        for batch in batches:
            for block in batch.column("block").to_pylist():
                _, sizes, words = read_block(block)
                for length, found in enumerate(sequences(words, text_starts(sizes), order)):
                    keys, counts = np.unique(found, return_counts=True)
                    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
                    rows = [(part, block, squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), squeeze(counts[a:b]))
                            for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False), length * parts) if a < b or part == 0]
                    columns = list(zip(*rows, strict=True)) or [[]] * len(ENTRIES)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ENTRIES, strict=True)], schema=ENTRIES)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Sum up the counts of one part's keys over all blocks, and answer each block in the order of its keys."""
        keys = [np.cumsum(restore(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(place, np.concatenate([restore(n, np.int64) for n in rows["counts"]])).astype(np.int64)[place]
        return rows[["part", "block"]].assign(counts=[squeeze(n) for n in np.split(counts, ends[:-1])])

    def score(answers: pd.DataFrame) -> pd.DataFrame:
        """The number of words and the sum of scores of each text of one block."""
        doc_ids, sizes, words = read_block(answers["block"].iloc[0])
        begin = text_starts(sizes)
        answered = np.concatenate([np.zeros(0, np.int64), *(restore(n, np.int64) for n in answers.sort_values("part")["counts"])])
        context = None
        for keys in sequences(words, begin, order):
            distinct, place = np.unique(keys, return_inverse=True)
            counts, answered = answered[:len(distinct)][place], answered[len(distinct):]
            if context is None:
                scores = counts / max(total, 1)
            else:
                scores = np.where(counts > 1, counts / before(context, begin, n_texts), BACKOFF * scores)
            context = counts
        text = np.repeat(np.arange(len(sizes)), sizes)
        return pd.DataFrame({"doc_id": doc_ids, "n_words": sizes, "log_score": np.bincount(text, np.log(scores), len(sizes))})

    answers = (blocks.select("block").repartition(max(1, n_blocks)).mapInArrow(ask, "part long, block string, keys binary, counts binary")
               .groupBy("part").applyInPandas(count, "part long, block string, counts binary"))
    return (answers.groupBy("block").applyInPandas(score, "doc_id long, n_words long, log_score double")
            .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
            .select("doc_id", "n_words", F.expr("if(n_words > 0, log_score, null)").alias("log_score"),
                    F.expr("if(n_words > 0, exp(-log_score / n_words), null)").alias("perplexity")))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by the trigram model of the whole corpus."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
