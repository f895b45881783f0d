"""Word hashes, tokens and the Hilbert curve against plain versions."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa

from ltvcurves.llm.hilbert import hilbert_index
from ltvcurves.llm.texts import Words
from ltvcurves.llm.tokens import WordTokenizer


def test_words_are_split_and_hashed_like_a_pattern():
    pick = random.Random(1)
    letters = [" ", "\n", "\x0b", "\x1c", "\xa0", "a", "B", "b", "é", "É", "."]
    for fold in (False, True):
        for _ in range(200):
            texts = [None if pick.random() < 0.1 else "".join(pick.choices(letters, k=pick.randrange(12))) for _ in range(pick.randrange(8))]
            plain = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") if fold else t or "" for t in texts]
            expected = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in plain]
            words, flat = Words(pa.array(texts, pa.string()), fold), [w for e in expected for w in e]
            assert words.ends.tolist() == np.cumsum([len(e) for e in expected]).tolist()
            assert len(set(zip(flat, words.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(words.hashes.tolist()))


def test_tokens_equal_the_tokenizers_own():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read(), max_stems=500)
    pick = random.Random(2)
    parts = [*"abcdeIÉéßÀ' .,;!\n\t\u0301İΣσ1234-_<|>", "'s", "<|endoftext|>", "ing", "the", " ", " "]
    for _ in range(1_500):
        text = "".join(pick.choices(parts, k=pick.randrange(30)))
        assert words.encode([text])[0] == words.pack(words.tokenizer.encode(text, add_special_tokens=False).ids)
    assert words.encode([None, ""]) == [b"", b""]


def test_forms_of_a_word_are_merged_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    text = "Stone stone, STONE. stone caf\u00e9, caf\u00e9. caf\u00e9 stone... <|ENDOFTEXT|> Stone,"
    for part in (text, text.replace(" <|ENDOFTEXT|>", "")):
        assert words.encode([part])[0] == words.pack(words.tokenizer.encode(part, add_special_tokens=False).ids)
    words.words.clear()
    words.encode(["Stone stone, STONE. stone caf\u00e9, caf\u00e9. caf\u00e9 "])
    assert set(words.words) == {b"stone", "caf\u00e9".encode(), b",", b"."}


def test_hilbert_curve_visits_every_cell_by_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2), (1, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        index = hilbert_index(cells, bits)
        assert sorted(index.tolist()) == list(range(len(cells)))
        assert np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1).max() == 1
