"""Encode texts with a tokenizer file, a word at a time through a cache."""

from __future__ import annotations

import re

import numpy as np

#: Control characters that Python splits at but tokenizers don't treat as white space.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_MOST_WORDS = 1_000_000
#: Marks that end words and never form a token with the letters before them.
_ENDS = ".,;:!?"


class WordEncoder(dict):
    """Ids of whole texts for tokenizers that drop white space and case.

    Such a tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row. The first ``_MOST_WORDS`` words seen are
    kept, frequent ones among them; the rest are encoded each time.
    """

    def __init__(self, tokenizer_json: str, end_id: int | None = None):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_ENDS)
        if core != word and core[-1:].isalpha():  # the tokenizer parts letters from such marks
            ids = self[core] + self[word[len(core):]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = self._encode(word)
        if len(self) < _MOST_WORDS:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, the end id last."""
        if _ODD_SPACE.search(text):
            return self._encode(text) + self.end
        return b"".join(map(self.__getitem__, text.split())) + self.end


_encoders: dict[tuple[int, int | None], WordEncoder] = {}


def shared_encoder(tokenizer_json: str, end_id: int | None = None) -> WordEncoder:
    """The encoder of this Python process, so that later tasks find its cache filled."""
    key = (hash(tokenizer_json), end_id)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json, end_id)
    return _encoders[key]
