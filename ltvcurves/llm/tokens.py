"""Fast token ids for tokenizers that treat each white-space separated word on its own."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

LETTERS = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100)) if c not in (0xD7, 0xF7)]
PLAIN_WORD = re.compile(f"([{''.join(LETTERS)}]*)([{re.escape(string.punctuation)}]*)")
# A full stop or comma that ends a word right after an ASCII letter, a digit or one of À to ÿ.
WORD_END = re.compile(rb"[.,](?=\s)(?:(?<=[A-Za-z0-9].)|(?<=\xC3[\x80-\x96\x98-\xB6\xB8-\xBF].))")


class RecentTable(dict):
    """Computed values by key. When ``size`` keys are held, the half asked for longest ago is forgotten."""

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size = compute, size
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    Fits tokenizers that drop white space, put text in lower case and split runs
    of letters from runs of punctuation, so that a text's ids are its words' ids
    in order. Words of Latin letters with punctuation behind them go straight to
    the merge model; all others take the tokenizer's full path. Merging takes most of
    the time, so ids of words come from a table of bounded size. Texts are put in
    lower case and full stops and commas set apart first, so that all forms of a word
    share an entry. ``definition`` is the text of the tokenizer's json file.
    """

    def __init__(self, definition: str, max_stems: int = 800_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.id_type = np.dtype(self.id_code)
        self.words = RecentTable(self.word_ids, max_stems)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c.lower())[0][0] for c in LETTERS}
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def pack(self, ids: list[int]) -> bytes:
        return array(self.id_code, ids).tobytes()

    def stem_ids(self, stem: str) -> bytes:
        return self.pack([t.id for t in self.tokenizer.model.tokenize(stem)]) if stem else b""

    def word_ids(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters
            return self.stem_ids(word.lower().decode())
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text)
        if plain:
            return self.stem_ids(plain[1].translate(self.letters)) + self.stem_ids(plain[2])
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def split(self, text: str) -> list[bytes]:
        """Words whose ids, joined, are the text's. Case is kept where it may tell an added token from plain text."""
        data = text.encode()
        lower = data.lower()
        return WORD_END.sub(rb" \g<0>", data if any(t in lower for t in self.added) else lower).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed little-endian integers of ``id_type``; a null text has none."""
        return [b"".join(map(self.words.__getitem__, self.split(text or ""))) for text in texts]
