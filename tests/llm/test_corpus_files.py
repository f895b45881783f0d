"""Packing, sharding, archives and url rules on small rows."""

from __future__ import annotations

import io
import os
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ltvcurves.llm import warc
from ltvcurves.llm.packing import pack_documents, sequences
from ltvcurves.llm.sharding import assign_shards, write_shards
from ltvcurves.llm.url_filter import filter_urls

PAGES = "page_id long, url string, html string, payload string"
# Made-up pages: no page, no url, repeated and accented contents, line breaks in a url.
ODD_PAGES = [(1, "http://a.example/x", "<p>é</p>", "?"), (2, None, None, "?"), (3, "http://b.example/\r\nWARC-Type: x", "", "?"),
             (4, "no url", "<p>é</p>", "?"), (5, "http://c.example/", "\r\n\r\n" * 3, "?"), (6, "", "<p>é</p>", "?")]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_hold_every_token_once(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = pack_documents(odd_documents.unionAll(odd_documents.where("doc_id = 3")), tokenizer_file(), 64)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    places = np.array([r["sequence_id"] * 64 + r["offset"] for r in rows])
    assert (places == np.r_[0, np.cumsum([r["length"] for r in rows])[:-1]]).all()
    assert all(r["offset"] + r["length"] <= 64 for r in rows)
    for doc in odd_documents.collect():
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        own = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc["doc_id"])
        times = 2 if doc["doc_id"] == 3 else 1
        assert np.frombuffer(b"".join(i for _, i in own), "<u4").tolist() == ids * times
    whole = {r["sequence_id"]: r["ids"] for r in sequences(pieces).collect()}
    assert all(len(ids) == 64 * 4 for s, ids in whole.items() if s < max(whole))
    assert pack_documents(no_documents, tokenizer_file()).collect() == []


@pytest.mark.parametrize("n_shards", [1, 4, 50])
def test_shards_differ_by_one_row_at_most(spark, scratch_dir, n_shards):
    rows = [(i, f"text {i}", None if i % 7 == 0 else "en", "same", None if i % 5 == 0 else 100) for i in range(23)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, lang string, source string, n_chars long")
    shards = assign_shards(docs, n_shards).toPandas()
    slots = shards.groupby("shard")["slot"].apply(sorted)
    sizes = [len(s) for s in slots] + [0] * (n_shards - len(slots))
    assert len(shards) == 24 and max(sizes) - min(sizes) <= 1 and all(s == list(range(len(s))) for s in slots)
    assert assign_shards(docs.where("false"), n_shards).collect() == []
    unique = docs.dropDuplicates(["doc_id"])
    write_shards(unique, assign_shards(unique, n_shards), f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 23


def test_shards_of_one_dimension_follow_its_order(spark):
    # Texts with a long common beginning, fractions, dates, numbers and booleans, each in an order unlike that of doc_id.
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "id * 7 % 400 AS number", "id * 7 % 400 / 400D AS fraction", "date_add(DATE'2024-01-01', int(id * 7 % 400)) AS day",
        "concat('www.example', lpad(id * 7 % 400, 3, '0')) AS name", "id * 7 % 400 >= 200 AS flag", "1 AS part", "2 AS before")
    for dimension in ("number", "fraction", "day", "name", "flag"):
        rows = assign_shards(docs, 2, (dimension,), keep=("part", "before", "number")).collect()
        assert {r["shard"] for r in rows if r["number"] < 190} == {0} and {r["shard"] for r in rows if r["number"] >= 210} == {1}
        assert {(r["part"], r["before"]) for r in rows} == {(1, 2)}


def test_two_fractions_spread_over_the_grid(spark):
    docs = spark.range(1_024).selectExpr("id AS doc_id", "id % 32 / 32D AS x", "id div 32 / 32D AS y")
    shards = assign_shards(docs, 4, ("x", "y")).join(docs, "doc_id").groupBy("shard").agg(
        (F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).collect()
    assert all(max(r["x"], r["y"]) <= 0.55 for r in shards)


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(ODD_PAGES * 1 + [(i, f"http://d.example/{i}", f"page {i} " * 50, "?") for i in range(10, 60)], PAGES)
    archives = warc.write_archives(pages, f"file://{scratch_dir}/warc", "2024-01-01T00:00:00Z")
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    for file in os.listdir(f"{scratch_dir}/warc"):
        with open(f"{scratch_dir}/warc/{file}", "rb") as stream:
            assert stream.read(4) == struct.pack("<I", warc.DICTIONARY_FRAME)
    first = {}
    for page in sorted(pages.collect()):
        record, html = got[page["page_id"]], page["html"] or ""
        leader = first.setdefault(html, page["page_id"])
        assert record["url"] == page["url"] and record["payload_bytes"] == len(html.encode())
        assert record["payload_digest"] == warc.payload_digest(html.encode())
        assert (record["record_type"], record["refers_to"]) == (("response", None) if leader == page["page_id"] else ("revisit", leader))
        assert record["payload"] == (html.encode() if leader == page["page_id"] else None)
    empty = warc.write_archives(pages.where("false"), f"file://{scratch_dir}/none", "2024-01-01T00:00:00Z")
    assert warc.read_archives(empty).collect() == []


@pytest.mark.parametrize("url", ["http://a.example/%20x?q='1'", "http://a.example/ é%", " http://a.example/ "])
def test_urls_are_stored_as_given(url):
    record = warc.encode_record(1, url, b"", None, "2024-01-01T00:00:00Z")
    assert warc.decode_record(record)["url"] == url
    assert (f"WARC-Target-URI: {url}\r\n".encode() in record) == (" " not in url)


def test_archives_of_other_writers(spark, scratch_dir):
    # Made-up records of several types, compressed without a dictionary.
    def record(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", f"Content-Length: {len(block)}", *more]
        return zstandard.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    with open(f"{scratch_dir}/other.warc.zst", "wb") as out:
        out.write(record("warcinfo", b"software: made up\r\n") + record("metadata", b"") + record("request", b"GET / HTTP/1.1\r\n\r\n", http)
                  + record("response", b"HTTP/1.1 200\r\nodd line\r\nTransfer-Encoding: chunked\r\nContent-Length: 99\r\n\r\n1\r\nx\r\n0\r\n\r\n", http)
                  + record("revisit", b"", "WARC-Refers-To: <urn:uuid:response>"))
    archives = spark.createDataFrame([(f"file://{scratch_dir}/other.warc.zst",)], "archive string")
    got = {r["record_type"]: r for r in warc.read_archives(archives).collect()}
    assert {k: r["payload_bytes"] for k, r in got.items()} == {"warcinfo": 19, "metadata": 0, "request": 0, "response": 11, "revisit": None}
    assert all(r["page_id"] is None and r["record_id"] == f"urn:uuid:{k}" for k, r in got.items())
    assert got["response"]["payload_digest"] == warc.payload_digest(b"1\r\nx\r\n0\r\n\r\n")


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    records = [warc.encode_record(i, None, b"payload %d" % i, None, "2024-01-01T00:00:00Z") for i in range(3)]
    assert warc.write_archive(out, iter(records)) == 3
    whole = out.getvalue()
    assert [r["page_id"] for r in warc.read_archive(io.BytesIO(whole), 7)] == [0, 1, 2]
    with pytest.raises(ValueError, match="dictionary frame"):
        list(warc.read_archive(io.BytesIO(struct.pack("<I", 1) + whole[4:])))
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_archive(io.BytesIO(whole[:-5])))
    for wrong in (records[0].replace(b"payload 0", b"payload 9"), records[0][:-1], b"HTTP/1.1 200 OK\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.decode_record(wrong)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/a", "block"), ("x.bad.com", "/a/b", "allow"), ("bad.com", "/twice", "allow"),
                                   ("bad.com", "/twice", "block"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://BAD.com/a?q": ("bad.com/a", "block"), "http://x.bad.com/a/b#f": ("x.bad.com/a/b", "allow"), "http://y.x.bad.com/a": ("bad.com/a", "block"),
            "http://notbad.com/a": ("com/", "allow"), "http://bad.com": (None, "allow"), "http://bad.com/twice": ("bad.com/twice", "block"),
            "bad.com/a": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://" + "a." * 2_000 + "bad.com/a": ("bad.com/a", "block"),
            "s://u://bad.com/a": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    got = filter_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == dict(enumerate([*urls.values(), *urls.values()]))
    assert {r["verdict"] for r in filter_urls(pages, rules.where("false"), "block").collect()} == {"block"}
    assert filter_urls(pages.where("false"), rules).collect() == []


@pytest.mark.parametrize("turn", [1, -1])
def test_longer_host_wins_among_equally_long_rules(spark, turn):
    rules = spark.createDataFrame([("a.bc", "/", "allow"), ("bc", "/xy", "block"), ("bc", "/x", "block")][::turn], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.bc/xy"), (2, "http://d.bc/xy")], "page_id long, url string")
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(pages, rules).collect()} == {1: ("a.bc/", "allow"), 2: ("bc/xy", "block")}


def test_no_key_of_a_large_universe_is_misjudged(spark):
    pages = spark.range(20_000).selectExpr("id AS page_id", "concat('http://h', id, '.example/p') AS url")
    rules = spark.range(0, 20_000, 9).selectExpr("concat('h', id, '.example') AS host", "'/' AS path", "'block' AS verdict")
    got = filter_urls(pages, rules)
    assert got.where("(verdict = 'block') <> (page_id % 9 = 0)").count() == 0 and got.count() == 20_000
