"""Find license notices in texts, also with small errors, and say where they stand.

A notice with a budget of k errors is cut into k + 1 pieces. Wherever it occurs with
at most k errors, at least one piece occurs unchanged, so exact hits of pieces, found
by one automaton for all notices, give every place worth checking. There a regular
expression that allows a bounded number of errors decides, and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.llm.texts import LETTERS_AND_DIGITS, text_slices

SCAN_BYTES = 1 << 20  # the automaton takes long texts in stretches of this size


class Notice(NamedTuple):
    """Words of a license notice, the license it names, and how many errors (bytes) it may have."""

    words: str
    label: str
    errors: int


# Short names of licenses, which count only as they stand.
NAMES = (Notice("mit license", "mit", 0), Notice("apache license", "apache", 0), Notice("general public license", "gpl", 0))
# Sentences long enough to be known again with errors.
NOTICES = (
    *NAMES,
    Notice("released under the mit license", "mit", 3),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    Notice("licensed under the apache license version 2 0", "apache", 4),
    Notice("licensed under the gnu general public license", "gpl", 4),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("subject to the terms of the mozilla public license", "mpl", 4),
    Notice("licensed under cc by 4 0", "cc-by", 1),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", 1),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", 1),
    Notice("free and unencumbered software released into the public domain", "unlicense", 5),
)
SPAN = "struct<notice: int, label: string, first_word: long, last_word: long, errors: int, similarity: double>"


def even_words(text: bytes) -> bytes:
    """The words of a text in lower case, with one space before, between and after them."""
    data = np.frombuffer(b" " + text.translate(LETTERS_AND_DIGITS) + b" ", np.uint8)
    return data[np.r_[True, (data[1:] != 0x20) | (data[:-1] != 0x20)]].tobytes()


class NoticeFinder:
    """Searches texts for all notices at once."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.texts = [f" {' '.join(notice.words.split())} ".encode() for notice in notices]
        self.patterns = [regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(text), notice.errors))
                         for text, notice in zip(self.texts, notices, strict=True)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (text, notice) in enumerate(zip(self.texts, notices, strict=True)):
            cuts = [len(text) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b].decode("latin-1"), []).append((number, a))
        self.longest = max(map(len, pieces))
        self.automaton = ahocorasick.Automaton()
        for piece, sources in pieces.items():
            self.automaton.add_word(piece, (len(piece), sources))
        self.automaton.make_automaton()

    def candidates(self, text: bytes) -> set[tuple[int, int]]:
        """Notices and the places where they would begin if they had no errors."""
        found = set()
        for begin in range(0, len(text), SCAN_BYTES):
            for end, (length, sources) in self.automaton.iter(text[begin:begin + SCAN_BYTES + self.longest].decode("latin-1")):
                found.update((number, begin + end + 1 - length - place) for number, place in sources)
        return found

    def spans(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """Notice, begin, end and errors of every place in a text of :func:`even_words`.

        Of places of one notice that overlap, the one with the fewest errors stays.
        """
        found = []
        for number, begin in self.candidates(text):
            notice, errors = self.texts[number], self.notices[number].errors
            if begin >= 0 and text.startswith(notice, begin):
                found.append((number, 0, begin, begin + len(notice)))
            elif errors:
                start = max(0, begin - errors)
                match = self.patterns[number].search(text[start:max(0, begin) + len(notice) + errors])
                if match:
                    found.append((number, sum(match.fuzzy_counts), start + match.start(), start + match.end()))
        kept: list[tuple[int, int, int, int]] = []
        exact = {place for place in found if place[1] == 0}
        taken: dict[int, list[tuple[int, int]]] = {}
        for number, errors, begin, end in sorted(exact) + sorted(set(found) - exact, key=lambda place: place[1:]):
            others = taken.setdefault(number, [])
            if errors == 0 or all(end - 1 <= a or begin >= b - 1 for a, b in others):
                others.append((begin, end))
                kept.append((number, begin, end, errors))
        return sorted(kept, key=lambda place: place[1])


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """doc_id, n_words and spans, the notices found in each document's whole text.

    ``docs`` needs doc_id and text; other columns are ignored. A span has the notice's
    number in ``notices``, its label, the first and last word it touches (from 0), its
    errors, and similarity, the share of the notice's characters without error. Case,
    punctuation and white space make no difference. Null and empty texts have no words
    and no spans; repeated rows are searched each. No documents give no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in text_slices(batches, "text"):
            n_words, spans = [], []
            for value in batch.column("text").cast(pa.large_binary()):
                text = even_words(value.as_py() or b"")
                n_words.append(text.count(b" ") - 1)
                spans.append([
                    {"notice": number, "label": notices[number].label, "first_word": text.count(b" ", 0, begin + 1) - 1,
                     "last_word": text.count(b" ", 0, end - 1) - 1, "errors": errors, "similarity": 1 - errors / len(finder.texts[number])}
                    for number, begin, end, errors in finder.spans(text)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(spans, span_type)], ["doc_id", "n_words", "spans"])

    span_type = pa.list_(pa.struct([("notice", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                    ("errors", pa.int32()), ("similarity", pa.float64())]))
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, n_words long, spans array<{SPAN}>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document of the corpus names: those named outright, and all that its notices show."""
    found = find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = F.filter("spans", lambda span: span["notice"] < len(NAMES))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda span: span["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda span: span["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"))
