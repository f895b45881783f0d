"""Find benchmark items that leaked into documents, also with small edits.

An item with an error budget of k edits is cut into k + 1 pieces. Wherever the
item occurs with at most k edits, at least one piece occurs unchanged, so exact
hits of pieces, found by one automaton for all items, give every place worth
checking. There the edit distance is computed with bit-parallel arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.llm.texts import text_slices

ERROR_RATE = 0.05  # edits allowed per character of an item
MIN_ITEM_CHARS = 30  # shorter items occur by chance
BLOCK_CHARS = 2_000_000  # characters of benchmark items that one automaton holds


def normalize(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def cut_pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of almost equal length, each with its place in the item."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any part of ``text`` (Myers' bit vectors)."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
            best = min(best, distance)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(same | down | right_up)), right_up & (same | down)
    return best


class LeakFinder:
    """Searches texts for all items at once. ``items`` maps numbers to normalized texts."""

    def __init__(self, items: dict[int, str], error_rate: float):
        self.items = items
        self.budgets = {i: math.floor(len(text) * error_rate) for i, text in items.items()}
        self.pieces = ahocorasick.Automaton()
        for i, text in items.items():
            for place, piece in cut_pieces(text, self.budgets[i]):
                found = self.pieces.get(piece, None)
                if found is None:
                    self.pieces.add_word(piece, [(i, place, len(piece))])
                else:
                    found.append((i, place, len(piece)))
        self.pieces.make_automaton()

    def leaks(self, text: str) -> dict[int, int]:
        """The fewest edits with which each leaked item occurs in a normalized text."""
        edits: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()
        for end, sources in self.pieces.iter(text):
            for i, place, length in sources:
                begin, budget = end + 1 - length - place, self.budgets[i]
                if edits.get(i) == 0 or (i, begin) in checked:
                    continue
                checked.add((i, begin))
                item = self.items[i]
                if begin >= 0 and text.startswith(item, begin):
                    edits[i] = 0
                    continue
                distance = best_match(item, text[max(0, begin - budget):begin + len(item) + budget])
                if distance <= budget:
                    edits[i] = min(distance, edits.get(i, distance))
        return edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and leaked item: doc_id, item_id and edits, the fewest found.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Texts are compared in lower case with white space evened out.
    Null and empty texts match nothing, nor do items under ``MIN_ITEM_CHARS``
    characters, which occur by chance. Items with equal texts are reported each, as are different
    texts with one item_id; repeated rows count once.
    Without documents or items there are no rows.

    Items are taken in blocks of bounded size, so a large benchmark costs more
    passes over the documents, not more memory.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_CHARS)
    schema = "doc_id long, item_id long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids, raw = zip(*dict.fromkeys(map(tuple, rows)), strict=True) if rows else ((), ())
        texts = {i: text for i, t in enumerate(raw) if len(text := normalize(t)) >= MIN_ITEM_CHARS}

        def search(batches: Iterator[pa.RecordBatch], texts: dict[int, str] = texts, ids: tuple[int, ...] = ids) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(texts, error_rate) if texts else None
            for batch in text_slices(batches, "text"):
                leaks = [(doc_id, ids[i], edits) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                         for i, edits in (finder.leaks(normalize(text)).items() if finder else ())]
                columns = list(zip(*leaks, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)], ["doc_id", "item_id", "edits"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
