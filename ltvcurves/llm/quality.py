"""Keep documents of good quality, judged by a linear scorer trained on weak labels.

Simple heuristics (labellers) each vote good, poor or not at all on every document.
Expectation-maximisation estimates from the votes of all documents, and from a
bounded sample of labelled ones, how reliable each labeller is, and from that how
likely each document is poor. These posteriors train a logistic scorer over hashed
words and word shapes, which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ltvcurves.llm.texts import Words, text_slices
from ltvcurves.session import materialize

ABSTAIN, GOOD, POOR = 0, 1, 2
LABELLERS = ("capitals", "symbols", "repeats", "function_words", "abuse")
# Frequent function words of English, French, Spanish and German.
FUNCTION_WORDS = ("the of and to in is it that with for on as by "
                  "le la les de des et un une en que qui pour dans "
                  "el los las y del se una por con para "
                  "der die das und den von zu ist mit ein eine").split()
# Bytes that plain prose rarely holds.
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~!", np.uint8))
# For each measured share: up to the first bound good, from the second on poor.
BOUNDS = {"capitals": (0.15, 0.4), "symbols": (0.01, 0.04), "repeats": (0.03, 0.1)}
FUNCTION_WORD_BOUNDS = (0.02, 0.08)  # poor up to the first, good from the second on
BUCKETS = 1 << 16
SAMPLE_ROWS = 20_000  # labelled documents that anchor the labels, and documents that train the scorer


def word_hashes(words: list[str]) -> np.ndarray:
    return np.sort(Words(pa.array(words), fold_case=True).hashes)


def contained(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    at = np.minimum(np.searchsorted(ordered, values), max(len(ordered) - 1, 0))
    return ordered[at] == values if len(ordered) else np.zeros(len(values), bool)


def shares(words: Words, hits: np.ndarray) -> np.ndarray:
    """Share of each text's words that are hits; 0 without words."""
    total = np.r_[0, np.cumsum(hits)]
    starts = np.r_[0, words.ends[:-1]]
    return (total[words.ends] - total[starts]) / np.maximum(words.ends - starts, 1)


def measure(words: Words, abusive: np.ndarray) -> dict[str, np.ndarray]:
    """What the labellers look at, as shares of each text's words."""
    data, begin, stop = words.data, words.begin, words.stop
    count = lambda hit: np.r_[0, np.cumsum(hit)]
    upper, symbol = count((data >= 65) & (data <= 90)), count(SYMBOLS[data])
    repeated = np.zeros(len(words.hashes), bool)
    repeated[1:] = words.hashes[1:] == words.hashes[:-1]
    return {"capitals": shares(words, upper[stop] - upper[begin] > 1),
            "symbols": shares(words, symbol[stop] > symbol[begin]),
            "repeats": shares(words, repeated),
            "function_words": shares(words, contained(words.hashes, word_hashes(FUNCTION_WORDS))),
            "abuse": shares(words, contained(words.hashes, abusive))}


def vote(measures: dict[str, np.ndarray], n_words: np.ndarray) -> dict[str, np.ndarray]:
    """Each labeller's votes; texts under five words get none."""
    votes = {name: np.where(measures[name] >= poor, POOR, np.where(measures[name] <= good, GOOD, ABSTAIN))
             for name, (good, poor) in BOUNDS.items()}
    few, many = FUNCTION_WORD_BOUNDS
    common = measures["function_words"]
    votes["function_words"] = np.where(common <= few, POOR, np.where(common >= many, GOOD, ABSTAIN))
    votes["abuse"] = np.where(measures["abuse"] > 0, POOR, GOOD)
    return {name: np.where(n_words < 5, ABSTAIN, votes[name]).astype(np.int32) for name in LABELLERS}


def features(words: Words, measures: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every feature present: its words, and each measure's level."""
    n_words = np.diff(np.r_[0, words.ends])
    levels = [np.uint64(1000 * i + 7) + np.ceil(np.sqrt(measures[name]) * 20).astype(np.uint64)
              for i, name in enumerate(LABELLERS)]
    text = np.concatenate([np.repeat(np.arange(len(n_words)), n_words), *[np.arange(len(n_words))] * len(levels)])
    bucket = np.concatenate([words.hashes % np.uint64(BUCKETS), *levels]).astype(np.int64)
    present = np.unique(text * BUCKETS + bucket)
    return present // BUCKETS, present % BUCKETS


def abusive_words(labelled: DataFrame, min_share: float = 0.01, max_words: int = 50_000) -> np.ndarray:
    """Hashes of the words that labelled toxic documents share and others hardly hold.

    ``labelled`` has text and toxic (0 or 1) and is bounded by its caller. A word
    must occur in at least three different toxic texts and in ``min_share`` of them.
    """
    labelled = materialize(labelled.dropDuplicates(["text"]))
    least = max(3, min_share * (labelled.agg(F.sum("toxic")).first()[0] or 0))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"), fold_case=True)
            text = np.repeat(np.arange(batch.num_rows), np.diff(np.r_[0, words.ends]))
            pairs = pd.DataFrame({"word": words.hashes.view(np.int64), "text": text}).drop_duplicates()
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[pairs["text"]]
            counts = pairs.assign(toxic=toxic, n=1).groupby("word", as_index=False)[["toxic", "n"]].sum()
            yield pa.RecordBatch.from_pandas(counts.astype("int64"), preserve_index=False)

    found = (labelled.mapInArrow(present, "word long, toxic long, n long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
             .where(f"toxic >= {least} and toxic >= 0.95 * n").orderBy(F.desc("toxic"), "word").limit(max_words).collect())
    return np.sort(np.array([r.word for r in found], np.int64).view(np.uint64))


def estimate_labels(patterns: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """Probability of being poor for each pattern of votes.

    ``patterns`` has one row per distinct combination of votes and known label
    (``known``: 0 good, 1 noisy, 2 abusive, -1 unknown) with its number of documents
    ``n``. A document is good or has one of several faults, one for each labeller to
    find, since a document that is poor in one way looks good to the others. Votes
    are taken as independent given that class. In turn, each labeller's accuracy in
    each class is estimated from the documents' classes, and these from the
    accuracies.
    """
    votes, n, known = patterns[list(LABELLERS)].to_numpy(), patterns["n"].to_numpy(float), patterns["known"].to_numpy()
    faults = np.arange(len(LABELLERS) + 1)
    possible = np.select([known[:, None] == k for k in (0, 1, 2)], [faults == 0, (faults > 0) & (faults < len(LABELLERS)), faults == len(LABELLERS)], True)
    classes = np.c_[np.ones(len(n)), 5.0 * (votes == POOR) + 0.01]
    for _ in range(rounds):
        classes = classes * possible
        weight = n[:, None] * classes / np.maximum(classes.sum(axis=1, keepdims=True), 1e-300)
        score = np.tile(np.log(weight.sum(axis=0) + 0.1), (len(n), 1))
        for labeller in votes.T:
            voted = weight[labeller != ABSTAIN].sum(axis=0)
            for value in (GOOD, POOR):  # no vote is no evidence
                cast = labeller == value
                score[cast] += np.log((weight[cast].sum(axis=0) + 0.1) / (voted + 0.2))
        classes = np.exp(score - score.max(axis=1, keepdims=True))
        classes /= classes.sum(axis=1, keepdims=True)
    return np.where(known >= 0, known > 0, 1 - classes[:, 0]).astype(float)


def train_scorer(sample: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model; ``sample`` has buckets and poor, the posterior of being poor.

    Each document counts once as poor and once as good, weighted by its posterior.
    """
    vector = F.udf(lambda buckets: Vectors.sparse(BUCKETS, buckets, [1.0] * len(buckets)), VectorUDT())
    rows = materialize(sample.select(vector("buckets").alias("features"), "poor"))
    both = (rows.select("features", F.lit(1.0).alias("label"), F.col("poor").alias("weight"))
            .unionAll(rows.select("features", F.lit(0.0).alias("label"), (1 - F.col("poor")).alias("weight")))
            .where("weight > 0.001"))
    model = LogisticRegression(weightCol="weight", regParam=0.0005, maxIter=25, standardization=False).fit(both)
    return model.coefficients.toArray(), model.intercept


def keep_good(docs: DataFrame, labels: DataFrame, max_poor: float = 0.5) -> DataFrame:
    """The documents that are kept, with all their columns and poor, the scorer's probability.

    ``docs`` needs doc_id and text, ``labels`` doc_id, quality and toxic (0 or 1
    each) for some documents; a document counts as poor when its quality is 0 or it
    is toxic. A column named poor is replaced. At most ``SAMPLE_ROWS``
    labelled documents, chosen by a hash of doc_id, serve as anchors, and as many
    documents train the scorer; votes and scores cover all documents. Texts
    without words give no evidence and stay, as do all documents when none is
    labelled or judged poor. No documents give no rows.
    """
    docs = docs.drop("poor")
    chosen = F.xxhash64("doc_id")
    known = (labels.where("quality is not null or toxic is not null").groupBy("doc_id")
             .agg(F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"), F.min(F.coalesce("quality", F.lit(1))).alias("quality"))
             .orderBy(chosen, "doc_id").limit(SAMPLE_ROWS))
    known = materialize(known.select("doc_id", F.col("toxic").cast("long"), F.expr("case when toxic = 1 then 2 when quality = 0 then 1 else 0 end").alias("known")))
    abusive = abusive_words(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"))

    def cast_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"), fold_case=True)
            votes = vote(measure(words, abusive), np.diff(np.r_[0, words.ends]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, votes.values())], ["doc_id", *votes])

    votes = materialize(docs.select("doc_id", "text").mapInArrow(cast_votes, "doc_id long, " + ", ".join(f"{n} int" for n in LABELLERS)))
    counts = (votes.join(F.broadcast(known), "doc_id", "left").groupBy(*LABELLERS, F.coalesce("known", F.lit(-1)).alias("known"))
              .agg(F.count("*").alias("n")).toPandas())
    if counts.empty:
        return docs.withColumn("poor", F.lit(0.0))
    posterior = docs.sparkSession.createDataFrame(counts[[*LABELLERS]].assign(known=counts["known"], poor=estimate_labels(counts)))
    training = (votes.orderBy(F.xxhash64("doc_id", F.lit("training")), "doc_id").limit(SAMPLE_ROWS)
                .join(F.broadcast(known), "doc_id", "left").withColumn("known", F.coalesce("known", F.lit(-1)))
                .join(F.broadcast(posterior), [*LABELLERS, "known"]).select("doc_id", "poor"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"), fold_case=True)
            text, bucket = features(words, measure(words, abusive))
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("poor"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bucket, pa.int32()))], ["poor", "buckets"])

    weights, intercept = train_scorer(docs.select("doc_id", "text").join(F.broadcast(training), "doc_id")
                                      .select("text", "poor").mapInArrow(featurize, "poor double, buckets array<int>"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"), fold_case=True)
            text, bucket = features(words, measure(words, abusive))
            total = intercept + np.bincount(text, weights[bucket], batch.num_rows)
            poor = np.where(np.diff(np.r_[0, words.ends]) > 0, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(poor)], [*batch.schema.names, "poor"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("poor", DoubleType())])).where(F.col("poor") <= max_poor)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the corpus that pass the quality scorer, with their probability of being poor."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).select("doc_id", "poor")
