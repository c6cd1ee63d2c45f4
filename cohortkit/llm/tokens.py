"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-pair tokenizers first cut a text into words and never merge across a cut.
Both kinds used here always cut between a non-space and the white space after
it, and between a letter and punctuation, so the ids of a text are the ids of
its space-led words in order. Words
repeat far more often than they are new, which makes a dictionary of encoded
words several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

# Unicode's White_Space characters, the set that tokenizers' patterns call \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
# A word ends before white space, or between a Latin letter and ASCII punctuation.
# The apostrophe doesn't count, since it starts contractions.
_WORDS = re.compile(f"[{_SPACE}]*(?:[{_LETTER}]+(?=[!-&(-/:-@|])|[^{_SPACE}]+)|[{_SPACE}]+")
# About 300 MB a worker when full. Later new words are still encoded, not kept.
CACHED_WORDS = 1_500_000


class WordEncoder(dict):
    """Maps a space-led word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cached_words = cached_words
        # Texts that hold a special token's string are encoded whole, as such a string may span words.
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)", re.IGNORECASE)
        # Each of them starts with these marks, which most texts lack.
        self._lead = re.match("[^A-Za-z]*", os.path.commonprefix(special))[0]

    def __missing__(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = np.array(ids, dtype="<u4").tobytes()
        if len(self) < self._cached_words:
            self[word] = packed
        return packed

    def ids(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of ``text`` (None counts as empty) followed by ``end_id``, as the tokenizer itself gives them.

        The string of a special token, such as ``<|endoftext|>``, is that token.
        """
        text = text or ""
        if self._lead in text and self._special.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array([*ids, end_id], dtype="<u4")
        words = _WORDS.findall(text)
        packed = b"".join(map(self.__getitem__, words)) + np.array([end_id], dtype="<u4").tobytes()
        return np.frombuffer(packed, dtype="<u4")


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer; it lives as long as the Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR).

    The driver reads the file and ships its text to the tasks, so executors
    need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
