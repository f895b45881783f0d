"""Compact shuffles of hashed keys: one row holds the keys of many texts for one part.

Sending a row for every word of a corpus would cost several times the corpus
itself. Here a task deals the keys of a few thousand texts into parts by hash and
sends one row per part, with the texts' ids, their number of keys and the keys cut
to as many bytes as they need.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa

PART_SCHEMA = "part long, doc_ids binary, sizes binary, keys binary"
FIELDS = pa.schema([("part", pa.int64()), ("doc_ids", pa.binary()), ("sizes", pa.binary()), ("keys", pa.binary())])


def hash_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key, from 0."""
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts


def deal(part: np.ndarray, text: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray, width: int) -> list[tuple]:
    """Rows of ``PART_SCHEMA`` for keys given with their part and their text's number (ascending).

    ``width`` is the number of low bytes that are kept of each key.
    """
    if len(part) == 0:
        return []
    order = np.argsort(part, kind="stable")
    part, text = part[order], text[order]
    packed = keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist()
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(part)], strict=True):
        runs = np.flatnonzero(np.r_[True, text[a + 1:b] != text[a:b - 1]])
        sizes = np.diff(np.r_[runs, b - a]).astype(np.int32)
        rows.append((int(part[a]), doc_ids[text[a + runs]].tobytes(), sizes.tobytes(), packed[a:b].tobytes()))
    return rows


def gather_documents(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """doc_id and keys (packed 64-bit numbers) of each document that the rows of one part name."""
    doc_ids, sizes, keys = gather(rows, width)
    owner = np.repeat(doc_ids, sizes)
    order = np.argsort(owner, kind="stable")
    owner, keys = owner[order], keys[order]
    start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
    ends = [*start[1:].tolist(), len(owner)]
    return pd.DataFrame({"doc_id": owner[start], "keys": [keys[a:b].tobytes() for a, b in zip(start.tolist(), ends, strict=True)]})


def to_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FIELDS, strict=True)], schema=FIELDS)


def gather(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, sizes and keys of all rows of one part, joined."""
    packed = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, width)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :width] = packed
    return (np.frombuffer(b"".join(rows["doc_ids"]), np.int64), np.frombuffer(b"".join(rows["sizes"]), np.int32),
            keys.view("<u8").ravel())
