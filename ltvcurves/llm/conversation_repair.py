"""Repair conversations so that user and assistant take turns, with the cheapest edits.

A repaired conversation has an optional system row, then pairs of a user and an
assistant row, or no rows at all. Each row becomes one letter for its role and fault,
and each conversation the word of its letters. Conversations that end alike share the
nodes of one automaton, built from the end: what the rest of a conversation costs, and
which edit comes next, is worked out once for each node and state of the grammar.

Edits: keep a row (K, free), give it the role user or assistant (R, 1), delete it
(D, 2), insert an empty row of either role (I, 5). Blank and repeated rows must go. A
truncated row that stays costs 5 more. Of equally cheap edits the first in ASCII order
is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import add, itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvcurves.session import materialize

# States of the grammar: nothing yet, after system, after user, after assistant. Where a row of each role leads:
NEXT_STATE = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
FILLED = (2, 2, 3, 2)  # where an inserted or renamed row leads; it takes the only role that fits
# Cheapest ends of a conversation from each state, and their first edit ("" at the end).
AT_END = ((0, ""), (10, "I"), (5, "I"), (0, ""))
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
# What orders the rows of a conversation; the beginning of a text and a hash stand for the whole text.
ORDER = {"turn": "long", "role": "string", "head": "string", "mark": "long"}
SIGNED = pa.schema([(name, pa.int64()) for name in ("conv_id", *COUNTS)] + [("signature", pa.string())])
REPAIRED = pa.schema([(name, pa.int64()) for name in ("conv_id", *COUNTS, "cost")] + [("audit", pa.string())])
ROWS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


@cache
def prepend(letter: str, rest: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """The node before a node: its least cost, the costs of all states above that, and their edits.

    ``rest`` are the costs of the following node above its least. ``letter`` is the
    row's role (``o`` for others), as a capital when it is truncated, or ``-`` when it must go.
    """
    role, stay = letter.lower(), TRUNCATED if letter.isupper() else 0
    best = []
    for state in range(4):
        options = [(DELETE + rest[state], "D")]
        if letter != "-":
            options.append((RENAME + stay + rest[FILLED[state]], "R"))
            kept = NEXT_STATE.get(role, (None,) * 4)[state]
            if kept is not None:
                options.append((stay + rest[kept], "K"))
        best.append(min(options))
    for _ in range(3):  # an inserted row may need another one
        best = [min(option, (INSERT + best[FILLED[state]][0], "I")) for state, option in enumerate(best)]
    least = min(cost for cost, _ in best)
    return least, tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


class SharedEnds:
    """The automaton's nodes along one signature, from its end; the next signature reuses those it shares.

    In the order of reversed signatures every node is built once, and only one
    signature's nodes are held at a time.
    """

    def __init__(self):
        self.nodes = [(0, tuple(cost for cost, _ in AT_END), "".join(edit or "." for _, edit in AT_END))]
        self.backwards = ""

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost of repairing a conversation, and the edits in order."""
        backwards = signature[::-1]
        shared = len(commonprefix((self.backwards, backwards)))
        del self.nodes[shared + 1:]
        for letter in backwards[shared:]:
            cost, rest, _ = self.nodes[-1]
            least, above, edits = prepend(letter, rest)
            self.nodes.append((cost + least, above, edits))
        self.backwards = backwards
        state, left, audit = 0, len(signature), []
        while (edit := self.nodes[left][2][state]) != ".":
            audit.append(edit)
            if edit == "K":
                state = NEXT_STATE[backwards[left - 1].lower()][state]
            elif edit != "D":
                state = FILLED[state]
            left -= edit != "I"
        cost, above, _ = self.nodes[-1]
        return cost + above[0], "".join(audit)


def tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches."""
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def sql_schema(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def in_order(rows: DataFrame) -> DataFrame:
    """The rows with null roles and texts as one space, and the columns that order a conversation."""
    filled = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumns({"head": F.substring("text", 1, 24), "mark": F.xxhash64("role", "text")})


def row_letters(rows: DataFrame) -> DataFrame:
    """conv_id, a letter for each row's role and fault, and what the row adds to its conversation's counts.

    Texts are not moved: each row is reduced to its order and its last character first.
    """
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    small = in_order(rows).select("conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"), F.right(text, F.lit(1)).alias("last"))
    conversation = Window.partitionBy("conv_id").orderBy(*ORDER)
    same_text = Window.partitionBy("conv_id", "mark").orderBy("turn")
    marked = small.repartition("conv_id").select(
        "*", F.row_number().over(same_text).alias("copy"), F.lag("initial").over(conversation).alias("initial_before"),
        F.lag("turn").over(conversation).alias("turn_before"))
    fault = F.expr("CASE WHEN last = '' THEN 'blank' WHEN copy > 1 THEN 'duplicate' WHEN last NOT IN ('.', '!', '?') THEN 'truncated' ELSE '' END")
    letter = F.expr("CASE WHEN fault IN ('blank', 'duplicate') THEN '-' WHEN initial NOT IN ('s', 'u', 'a') THEN 'o' ELSE initial END")
    counts = [F.expr("greatest(turn - turn_before - 1, 0L)"), *[F.col("fault") == name for name in COUNTS[1:4]],
              F.expr("coalesce(concat(initial_before, initial) NOT IN ('su', 'ua', 'au'), false)")]
    return marked.withColumn("fault", fault).sortWithinPartitions("conv_id", *ORDER).select(
        "conv_id", F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        *[count.cast("long").alias(name) for name, count in zip(COUNTS, counts, strict=True)])


def find_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its faults, and the cost and letters (``audit``) of the cheapest edits.

    ``rows`` need conv_id, turn, role and text; other columns are ignored. Rows go by
    turn, nulls first, then by role and text. ``gaps`` counts missing turns between the
    first and the last, ``illegal`` the neighbours that do not follow each other in the
    grammar. Of a row's faults only the first counts: ``blank`` without text,
    ``duplicate`` of an earlier row's role and text, ``truncated`` without a full stop,
    exclamation or question mark at the end. Null roles and texts count as one space,
    repeated rows as rows; rows without conv_id are left out. No rows give no conversations.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv_id, group in groupby(tuples(batches), itemgetter(0)):
                letters, counts = bytearray(), (0,) * len(COUNTS)
                for _, letter, *more in group:
                    letters += letter.encode()
                    counts = tuple(map(add, counts, more))
                yield conv_id, *counts, letters.decode()

        return record_batches(conversations(), SIGNED)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = SharedEnds()
        return record_batches(((*row[:-1], *ends.repair(row[-1])) for row in tuples(batches)), REPAIRED)

    signed = materialize(row_letters(rows.where("conv_id is not null")).mapInArrow(sign, sql_schema(SIGNED)))
    order = [F.reverse("signature"), "conv_id"]  # equal signatures may fill several partitions
    return signed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(repair, sql_schema(REPAIRED))


def apply_edits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """conv_id, place, role and text of the repaired rows.

    ``rows`` are tuples of conv_id, audit, role and text. A row with an audit begins a
    conversation, its own rows follow in order without one.
    """
    conv_id, edits, place, role = None, iter(""), 0, ""
    for next_id, audit, old_role, text in chain(rows, [(None, "", None, None)]):
        for edit in edits:
            if edit != "I":
                break
            role = "assistant" if role[:1] == "u" else "user"
            yield conv_id, place, role, ""
            place += 1
        if audit is not None:
            conv_id, edits, place, role = next_id, iter(audit), 0, ""
        elif edit != "D":
            role = old_role if edit == "K" else "assistant" if role[:1] == "u" else "user"
            yield conv_id, place, role, text
            place += 1


def repaired_rows(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after their edits: conv_id, place (from 0), role and text.

    ``repairs`` comes from :func:`find_repairs` for the same rows. The rows of one
    conversation follow each other in one partition, in order; they pass through a task
    one by one, so a very long conversation takes time but no memory.
    """
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in {**ORDER, "text": "string"}.items()]
    both = repairs.select("conv_id", "audit", *empty).unionByName(in_order(rows.where("conv_id is not null")).withColumn("audit", F.lit(None).cast("string")))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        lambda batches: record_batches(apply_edits(tuples(batches)), ROWS), sql_schema(ROWS))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines, straight from :func:`repaired_rows`."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            for conv_id, group in groupby(tuples(batches), itemgetter(0)):
                digest = hashlib.sha256()
                for _, place, role, text in group:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()

        return record_batches(conversations(), DIGESTS)

    return repaired.mapInArrow(digest, sql_schema(DIGESTS))
