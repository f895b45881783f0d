"""Group documents whose word shingles overlap enough, directly or over other documents.

Copies with equal shingle sets are grouped first and one of each takes part.
Two sets that overlap enough share a value among the first few of each in any
common order, so every set sends its first values, the corpus's frequent ones
last. Of those that meet there the signatures are compared, and sets whose
signatures allow the required overlap are brought together in small groups, which
are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.llm.components import connected_components
from ltvcurves.llm.occurrence_join import link_groups, needed_overlap
from ltvcurves.llm.parts import deal, hash_part
from ltvcurves.llm.texts import Words, scramble, text_slices
from ltvcurves.session import materialize

FREQUENT = 50_000  # shingles that come last in the common order, the most frequent ones
PART_BYTES = 40_000_000  # of text whose first shingles make up one part
SLICE_BYTES = 2_000_000  # of text hashed at once
GROUP_ROWS = 2_000  # documents searched together; larger groups are searched in pairs of blocks
PAIRWISE = 2_000  # sets of one run that are compared by signature; larger runs become groups as they are
SIGNATURE_BITS = (512, 2_048, 8_192, 32_768)  # sets get the next length from four times the values on
LONG_SETS = (0, 1_000, 4_000, 16_000)
HELD_IDS = 2_000_000  # rows of groups up to which every task holds their ids, so that other texts need not move
SENT = np.dtype([("print", np.uint64), ("size", np.int32)])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    words = Words(texts, fold_case=True)
    hashes, sets = words.windows(size), []
    for a, b in zip([0, *words.ends[:-1].tolist()], words.ends.tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(hashes[a:b - size + 1]))
        else:
            whole = np.uint64(b - a)
            for h in words.hashes[a:b]:
                whole = scramble(np.array([whole], np.uint64) * np.uint64(31) + h)[0]
            sets.append(np.array([whole] if b > a else [], np.uint64))
    return sets


def set_print(values: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    return int(scramble(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))


def signatures(values: np.ndarray) -> bytes:
    """Parities of the values that fall into each of a number of cells, for every length the set's size calls for.

    Two signatures differ in at most as many bits as the sets differ in values.
    """
    levels = [bits for bits, least in zip(SIGNATURE_BITS, LONG_SETS, strict=True) if len(values) >= least]
    cells = (values >> np.uint64(11)).astype(np.int64)
    return b"".join(np.packbits(np.bincount(cells % bits, minlength=bits) & 1).tobytes() for bits in levels)


def first_values(values: np.ndarray, frequent: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """So many first values in the common order that sets which overlap enough share one of them."""
    count = len(values) - -(-percent * len(values) // 100) + 1
    at = np.minimum(np.searchsorted(frequent, values), max(len(frequent) - 1, 0))
    place = np.where(frequent[at] == values, rank[at], 0) if len(frequent) else np.zeros(len(values))
    return values[np.argsort(place, kind="stable")[:count]] if place.any() else values[:count]


def profile(docs: DataFrame, size: int) -> DataFrame:
    """n_shingles, fingerprint and signature of every document, and, without doc_id, shingles that are frequent in many texts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), size)
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = counts >= max(4, len(sets) // 1000)
            none = [None] * int(often.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*batch.column("doc_id").to_pylist(), *none], pa.int64()),
                 pa.array(np.r_[np.array([len(s) for s in sets], np.int64), counts[often]]),
                 pa.array(np.r_[np.array([set_print(s) for s in sets], np.uint64), values[often]].view(np.int64)),
                 pa.array([*(signatures(s) if len(s) else None for s in sets), *none], pa.binary())],
                ["doc_id", "n_shingles", "print", "signature"])

    return materialize(docs.mapInArrow(measure, "doc_id long, n_shingles long, print long, signature binary"))


def may_overlap(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, bits: list[tuple[np.ndarray, np.ndarray]], percent: int) -> np.ndarray:
    """Which pairs of sets (given by place) have sizes and signatures that allow the required overlap."""
    small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    fits = 100 * small >= percent * large
    allowed = small + large - 2 * needed_overlap(small, large, percent)
    for row, table in bits:
        test = np.flatnonzero(fits & (row[a] >= 0) & (row[b] >= 0))
        for part in np.array_split(test, len(test) * table.shape[1] // 1_000_000 + 1):
            differ = np.bitwise_count(table[row[a[part]]] ^ table[row[b[part]]])
            fits[part] = differ.sum(axis=1, dtype=np.int64) <= allowed[part]
    return fits


def sharing_sets(docs: DataFrame, parts: int, frequent: np.ndarray, rank: np.ndarray, size: int, percent: int) -> DataFrame:
    """Rows (run, print): different sets of similar size that have one of their first values in common are in a common run.

    Values with the same sets make one run. Most first values occur in one set only and
    end here, so that signatures travel for the others alone.
    """
    fields = [("part", pa.int64()), ("sets", pa.binary()), ("counts", pa.binary()), ("values", pa.binary())]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = {set_print(s): s for s in shingle_sets(batch.column("text"), size) if len(s)}
            about = np.array([(p, len(s)) for p, s in sets.items()], SENT)
            first = [first_values(s, frequent, rank, percent) for s in sets.values()]
            values = np.concatenate([np.zeros(0, np.uint64), *first])
            owner = np.repeat(np.arange(len(first)), [len(f) for f in first])
            rows = [(part, about[np.frombuffer(owners, np.int64)].tobytes(), counts, packed)
                    for part, owners, counts, packed in deal(hash_part(values, parts), owner, np.arange(len(first)), values, 8)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        sets = np.repeat(np.frombuffer(b"".join(rows["sets"]), SENT), np.frombuffer(b"".join(rows["counts"]), np.int32))
        values, prints, sizes = np.frombuffer(b"".join(rows["values"]), np.uint64), sets["print"], sets["size"].astype(np.int64)
        order = np.lexsort((prints, sizes, values))
        values, prints, sizes = values[order], prints[order], sizes[order]
        new = np.r_[True, (values[1:] != values[:-1]) | (prints[1:] != prints[:-1])]  # equal sets count once
        values, prints, sizes = values[new], prints[new], sizes[new]
        # A value's sets are in order of size, and a run ends where the next one is too large for all before it.
        start = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])])
        length = np.diff(np.r_[start, len(values)])
        run, shared = np.repeat(np.add.reduceat(scramble(prints), start), length), np.repeat(length > 1, length)
        return pd.DataFrame({"run": run[shared].view(np.int64), "print": prints[shared].view(np.int64)}).drop_duplicates()

    sent = docs.mapInArrow(send, "part long, sets binary, counts binary, values binary")
    return sent.repartition(parts, "part").groupBy("part").applyInPandas(meet, "run long, print long")


def candidate_groups(docs: DataFrame, profiles: DataFrame, frequent: np.ndarray, rank: np.ndarray, size: int, percent: int) -> DataFrame:
    """Rows (leader, doc_id); documents that may overlap enough are in a common leader's group."""
    parts = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 8

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["run", "doc_id"])
        run, ids, sizes = (rows[c].to_numpy() for c in ("run", "doc_id", "n_shingles"))
        # For each length of signatures every set's row, or -1, and the rows as 64-bit numbers.
        packed = np.frombuffer(b"".join(rows["signature"]), np.uint64)
        level = np.searchsorted(LONG_SETS, sizes, side="right") - 1
        widths = np.array(SIGNATURE_BITS) // 64
        begin = np.cumsum(np.cumsum(widths)[level]) - np.cumsum(widths)[level]
        bits = []
        for i, width in enumerate(widths.tolist()):
            has = np.flatnonzero(level >= i)
            row = np.full(len(sizes), -1)
            row[has] = np.arange(len(has))
            bits.append((row, packed[(begin[has] + widths[:i].sum())[:, None] + np.arange(width)]))
        del packed
        start = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        length = np.diff(np.r_[start, len(run)])
        left = np.repeat(start + length, length) - np.arange(len(run)) - 1  # later sets of the same run
        meets = np.repeat(length > PAIRWISE, length)
        here = np.flatnonzero((left > 0) & ~meets)
        step = 1
        while len(here):
            fits = may_overlap(here, here + step, sizes, bits, percent)
            meets[here[fits]] = meets[here[fits] + step] = True
            step += 1
            here = here[left[here] >= step]
        at = np.flatnonzero(meets)
        group = np.repeat(np.arange(len(start)), length)[at]
        leader = at[np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])]
        leader = np.repeat(leader, np.unique(group, return_counts=True)[1])
        return pd.DataFrame({"leader": ids[leader], "doc_id": ids[at]}).drop_duplicates()

    # Of equal sets only the first document takes part.
    first = (profiles.where("doc_id is not null and n_shingles > 0").groupBy("print")
             .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")).select("print", "first.*"))
    runs = sharing_sets(docs, parts, frequent, rank, size, percent).repartition("print").distinct()
    sets = runs.join(first, "print").select(F.pmod("run", F.lit(parts)).alias("part"), "run", "doc_id", "n_shingles", "signature")
    return sets.repartition(parts, "part").groupBy("part").applyInPandas(compare, "leader long, doc_id long").distinct()


def search_groups(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each leader's group as far as they overlap enough."""
    groups = materialize(groups)
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = groups.join(blocks, "leader").select("leader", "doc_id", own.alias("own"), other.alias("other"))
    members = members.select("doc_id", "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("leader", "low", "high", "doc_id")), pa.array(sets, pa.binary())],
                                             ["leader", "low", "high", "doc_id", "shingles"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        first = link_groups([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        links = pd.DataFrame({"a": ids, "b": ids[first]})
        return links[links["a"] != links["b"]]

    if groups.count() <= HELD_IDS:
        docs = docs.join(F.broadcast(groups.select("doc_id").distinct()), "doc_id", "left_semi")
    key = ["leader", "low", "high"]
    return (members.join(docs, "doc_id").select(*key, "doc_id", "text")
            .mapInArrow(to_sets, "leader long, low long, high long, doc_id long, shingles binary")
            .groupBy(*key).applyInPandas(search, "a long, b long"))


def group_near_duplicates(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n_shingles (its distinct shingles) and component_id.

    ``docs`` needs doc_id (unique) and text; other columns are ignored, as are rows
    without doc_id. Texts are split at ASCII white space and compared with A-Z in
    lower case. Documents are linked when their shingle sets have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id
    reachable over links. A text with fewer words than a shingle is one shingle; a
    null text, or one without words, has none and is linked with nothing. No
    documents give no rows.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    profiles = profile(docs, shingle_words)
    frequent = (profiles.where("doc_id is null").groupBy("print").agg(F.sum("n_shingles").alias("n"))
                .orderBy(F.desc("n"), "print").limit(FREQUENT).toPandas())
    values = frequent["print"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    groups = candidate_groups(docs, profiles, values[order], len(values) - order, shingle_words, percent)
    components = connected_components(search_groups(docs, groups, shingle_words, percent))
    sizes = profiles.where("doc_id is not null")
    copies = sizes.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    classes = copies.join(components, F.col("first") == F.col("node"), "left").select(
        "print", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return sizes.join(classes, ["print", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in groups with a similarity of 0.85 or more over shingles of four words."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85)
