"""Near duplicates, repeated passages and benchmark leaks against brute force on small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ltvcurves.llm.components import connected_components
from ltvcurves.llm.decontaminate import best_match, find_leaks
from ltvcurves.llm.near_duplicates import group_near_duplicates, search_groups, sharing_sets
from ltvcurves.llm.occurrence_join import link_groups
from ltvcurves.llm.substring_dedup import remove_repeats

WORD = r"[^\x20\x09-\x0D]+"


def roots(n, links):
    """The smallest member of each node's component."""
    root = list(range(n))
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def similar(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def copies(seed, words, groups, copies_each, edits):
    """Texts in groups of copies with a few words changed."""
    pick, texts = random.Random(seed), []
    for _ in range(groups):
        base = [f"w{pick.randrange(3000)}" for _ in range(words)]
        for _ in range(copies_each):
            text = list(base)
            for _ in range(pick.randrange(edits + 1)):
                text[pick.randrange(words)] = f"x{pick.randrange(10 ** 9)}"
            texts.append(" ".join(text))
    pick.shuffle(texts)
    return texts


def test_linked_sets_equal_all_pairs():
    pick = np.random.default_rng(3)
    for _ in range(150):
        bases = [pick.integers(0, 60, pick.integers(1, 40)) for _ in range(3)]
        sets = []
        for _ in range(pick.integers(0, 25)):
            base = bases[pick.integers(3)].copy()
            base[pick.integers(0, len(base), pick.integers(0, 3))] = pick.integers(0, 90)
            sets.append(np.unique(base).astype(np.uint64))
        plain = [set(s.tolist()) for s in sets]
        links = [(i, j) for i in range(len(sets)) for j in range(i) if similar(plain[i], plain[j], 85)]
        assert link_groups(sets, 85).tolist() == roots(len(sets), links)


def check_groups(docs, size, percent):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    sets = []
    for i in sorted(rows):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), rows[i] or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    expected = roots(len(sets), [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j], percent)])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_near_duplicates(docs, size, percent).collect()}
    assert got == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    return expected


def test_only_texts_of_grouped_documents_move(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "A b c d e"), (3, "f g h i j"), (4, "a b c d e")], "doc_id long, text string")
    groups = spark.createDataFrame([(1, 1), (1, 2), (3, 3)], "leader long, doc_id long")
    links = search_groups(docs, groups, 2, 85)
    assert "LeftSemi" in links._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr("ltvcurves.llm.near_duplicates.HELD_IDS", 0)
    assert links.collect() == search_groups(docs, groups, 2, 85).collect() == [(2, 1)]


def test_only_sets_with_a_common_first_value_and_similar_size_are_compared(spark):
    words = [f"v{i}" for i in range(100)]
    alike = [" ".join(words), " ".join([*words[:-1], "end"])]
    texts = [*copies(7, 60, 30, 1, 0), *alike, *alike, " ".join(words[:50]), "a b c d e", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    none = np.zeros(0, np.uint64)
    for parts in (1, 50):
        rows = sharing_sets(docs, parts, none, none, 4, 85).distinct().collect()
        assert len({r["run"] for r in rows}) == 1 and len(rows) == len({r["print"] for r in rows}) == 2


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = copies(5, 80, 12, 9, 4) + copies(6, 2_000, 3, 4, 60)
    expected = check_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85)
    assert len(set(expected)) < len(texts)


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    check_groups(odd_documents, 4, 85)
    check_groups(odd_documents, 5, 80)
    assert group_near_duplicates(no_documents, 4, 85).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def check_passages(docs, size):
    rows, seen, expected = {r["doc_id"]: r["text"] for r in docs.collect()}, set(), {}
    for i in sorted(rows):
        words = re.findall(WORD, rows[i] or "")
        windows = [tuple(words[k:k + size]) for k in range(len(words) - size + 1)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(size)}
        seen.update(windows)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = remove_repeats(docs, size)
    assert got.columns[:len(docs.columns)] == [c for c in docs.columns if c != "kept"] + got.columns[len(docs.columns) - 1:len(docs.columns)]
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got.collect()} == expected
    return sum(n for _, n, _ in expected.values())


def test_repeated_passages_equal_brute_force(spark, odd_documents, no_documents):
    texts = copies(7, 60, 5, 6, 3)
    texts += [" ".join([*texts[0].split()[10:40], f"own{i}", *texts[1].split()[:12]]) for i in range(4)]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    assert check_passages(docs, 13) > 0
    check_passages(odd_documents, 3)
    assert remove_repeats(no_documents).collect() == []


@pytest.mark.parametrize("first", [-40, 2 ** 62])
def test_repeated_passages_with_any_ids(spark, first):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(first, text), (first + 1, text)], "doc_id long, text string").coalesce(1)
    assert sorted((r["doc_id"] - first, r["n_removed"]) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 20)]


def test_edit_distance_to_any_part_of_a_text():
    pick = random.Random(4)
    for _ in range(300):
        item, text = ("".join(pick.choices("abc", k=pick.randrange(a, 14))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for c in item:
            row = [row[0] + 1, *row[1:]] if not text else row
            new = [row[0] + 1]
            for j, d in enumerate(text):
                new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
            row = new if text else row
        assert best_match(item, text) == min(row)


def test_leaks_with_and_without_edits(spark, odd_documents, no_documents):
    item = "The quick brown fox jumps over the lazy dog while nobody in the quiet village looks up from supper."
    edited = item.replace("fox", "cat").replace("village", "vilage")
    texts = [f"Before. {item} After.", f"so {edited.upper()} it ends", item.replace(" ", "\n  "), item[:60], "Nothing of the sort.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item, 1), (8, None, 1), (9, "too short", 1), (10, "", 1)], "item_id long, text string, edits int")
    assert sorted(tuple(r) for r in find_leaks(docs, benchmark).collect()) == [(0, 7, 0), (1, 7, 4), (2, 7, 0)]
    assert find_leaks(odd_documents, benchmark).collect() == find_leaks(no_documents, benchmark).collect() == []
    assert find_leaks(docs, benchmark.where("false")).collect() == []


def test_leaks_of_items_that_share_an_id(spark):
    texts = ["one question about the height of a mountain", "another question about the depth of a lake"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, t) for t in [*texts, texts[0]]], "item_id long, text string")
    assert sorted(tuple(r) for r in find_leaks(docs, benchmark).collect()) == [(0, 0, 0), (1, 0, 0)]
