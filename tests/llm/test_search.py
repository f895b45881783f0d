"""Lexical search, license notices and conversation repair against plain versions on small rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

from ltvcurves.llm.conversation_repair import SharedEnds, conversation_digests, find_repairs, repaired_rows
from ltvcurves.llm.lexical_search import rank_documents
from ltvcurves.llm.license_scan import NAMES, Notice, NoticeFinder, even_words, find_notices

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(all_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in other for _, other in counts) + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


def test_ranking_equals_plain_scores(spark, odd_documents):
    pick = random.Random(5)
    vocabulary = [*"the The été ÉTÉ a1 b c d e f g word two a b".split(), "x" * 5_000, "\xa0", "w3"]
    texts = ["".join(pick.choice(vocabulary) + pick.choice([" ", "\n", ", ", "-", "_"]) for _ in range(pick.randrange(60))) for _ in range(120)]
    rows = [(100 + i, text) for i, text in enumerate([*texts, texts[0], texts[0]])]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(5)
    items = [(i, text) for i, text in enumerate(["the word", "été w3 x", texts[0], texts[1], "unseen", "", None, "b B b"])]
    got = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == plain_ranking([tuple(r) for r in docs.collect()], items, 7)


def test_ranking_without_documents_or_items(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "a b"), (2, None)], "item_id long, text string")
    assert rank_documents(no_documents, items).count() == 0
    assert rank_documents(odd_documents, items.where("item_id = 2")).count() == 0


def test_named_licenses_equal_plain_search(spark, odd_documents):
    pick = random.Random(6)
    words = ["mit", "MIT", "license", "License", "apache", "general", "public", "der", "licensé", "été"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", "\n", ", ", " -- "]) for _ in range(pick.randrange(80))) for _ in range(150)]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(texts)], "doc_id long, text string"))
    found = {r["doc_id"]: r for r in find_notices(docs).collect()}
    for doc_id, text in docs.collect():
        split = terms(text)
        places = sorted((i, n.label) for n in NAMES for i in range(len(split)) if split[i:i + len(n.words.split())] == n.words.split())
        got = found[doc_id]
        assert got["n_words"] == len(split)
        assert sorted((s["first_word"], s["label"]) for s in got["spans"] if s["notice"] < len(NAMES)) == places


def test_notices_are_found_with_errors():
    finder = NoticeFinder([Notice("permission is hereby granted free of charge", "mit", 4), Notice("mit license", "mit", 0)])
    spans = lambda text: finder.spans(even_words(text.encode()))
    notice = "Permission is hereby granted, free of charge"
    (_, begin, end, errors), = spans(f"Früher. {notice}!")
    assert errors == 0 and even_words(f"Früher. {notice}!".encode())[begin:end].strip() == notice.lower().replace(",", "").encode()
    assert [s[3] for s in spans("so permision is herebly granted free of chrge to")] == [3]
    assert spans("permission was never given free of charge") == []
    assert [s[3] for s in spans(" ".join([notice] * 3))] == [0, 0, 0]
    far = "word " * 300_000  # long enough to be scanned in several stretches
    assert len(spans(far + notice + far + notice)) == 2


def plain_repair(letters):
    """Cheapest edits by searching all of them, least audit first among equals."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(letters) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        steps = [(5, "I", at, follow.get((last, role))) for role in "ua"]
        if at < len(letters):
            letter = letters[at]
            steps.append((2, "D", at + 1, last))
            if letter != "-":
                stay = 5 * letter.isupper()
                steps += [(stay, "K", at + 1, follow.get((last, letter.lower())))]
                steps += [(1 + stay, "R", at + 1, follow.get((last, role))) for role in "ua"]
        for more, edit, place, state in steps:
            if state is not None:
                heapq.heappush(heap, (cost + more, audit + edit, place, state))
    raise AssertionError("a conversation can always be emptied")


def test_cheapest_edits_equal_full_search():
    pick, ends = random.Random(7), SharedEnds()
    signatures = sorted({"".join(pick.choices("suaoSUAO-", (2, 9, 9, 1, 1, 3, 3, 1, 2), k=pick.randrange(9))) for _ in range(1500)}, key=lambda s: s[::-1])
    for signature in [*signatures, *reversed(signatures)]:
        assert ends.repair(signature) == plain_repair(signature), signature


def test_conversations_are_described_and_repaired(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 3, "system", "Be kind."), (2, 4, "user", "What"), (2, 7, "user", "What? "), (2, 8, "assistant", "Yes.\n"), (2, 9, "assistant", "Yes.\n"),
        (3, None, None, None), (3, 5, "tool", "Ok."),
        (4, 1, "user", "One."), (4, 2, "user", "Two."),
        (5, 1, "user", "")]
    rows += [(6, i, "user" if i % 2 == 0 else "assistant", f"Row {i}.") for i in range(20_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumnRenamed("conv_id", "CONV_ID").repartition(4)
    repairs = find_repairs(frame)
    got = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert got[6] == (0, 0, 0, 0, 0, 0, "K" * 20_000)
    assert {i: got[i] for i in range(1, 6)} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 2, 4, "KDKKD"), 3: (0, 1, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 1, 1, "KR"), 5: (0, 1, 0, 0, 0, 2, "D")}
    repaired = repaired_rows(frame, repairs)
    texts = {}
    for conv_id, _, role, text in sorted(map(tuple, repaired.collect())):
        texts.setdefault(conv_id, []).append(f"{role}:{text}")
    assert texts[4] == ["user:One.", "assistant:Two."] and texts[2] == ["system:Be kind.", "user:What? ", "assistant:Yes.\n"]
    assert texts.keys() == {1, 2, 4, 6}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert find_repairs(empty).count() == 0 and repaired_rows(empty, find_repairs(empty)).count() == 0


def test_inserted_rows_take_the_missing_role(spark):
    # A made-up conversation whose only good repair is to add an answer.
    rows = spark.createDataFrame([(1, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(9)], "conv_id long, turn long, role string, text string")
    repairs = find_repairs(rows)
    assert repairs.first()["audit"] == "KKKKKKKKD"
    forced = repairs.selectExpr("conv_id", "'KKKKKKKKKI' AS audit")
    assert tuple(repaired_rows(rows, forced).orderBy("place").collect()[-1]) == (1, 9, "assistant", "")
