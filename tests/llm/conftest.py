"""Lets Spark's Python workers import the library, and gives the tests awkward documents."""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

sys.path.insert(0, ROOT)

# Made-up texts: none, blank, one word, odd white space, accents, capitals, a very long word, a very long text.
ODD_TEXTS = [None, "", "  \n\t ", "word", "two\x0bwords", "Été à NOËL\xa0là", "Zu EINER Zeit", "x" * 5_000,
             " ".join(f"w{i % 977}" for i in range(30_000)), "a b c d", "A b C d", "a b c d"]


@pytest.fixture()
def odd_documents(spark):
    """Documents with awkward texts; columns named like those that operators add."""
    rows = [(i, text, "?", -1, i * 1.5) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, part long, poor double")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.where("false")
