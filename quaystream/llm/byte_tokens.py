"""Byte-level BPE ids from a vocabulary file of the ``tokenizers`` library.

The ids are that library's. Most texts go through ``tiktoken``, which merges the
same vocabulary about four times as fast; texts that it cannot take, or where an
added token counts as one, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Splits text before byte pairs are merged, as the vocabulary expects.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond this length makes the fast splitter give up.
_LONG_SPACE = re.compile(r"\s{20000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """Encodes texts; ``pieces`` holds the bytes of every id, ``lengths`` their numbers."""

    def __init__(self, vocabulary: str):
        self._exact = Tokenizer.from_file(vocabulary)
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): k for token, k in self._exact.get_vocab(False).items()
                 if all(c in letters for c in token)}
        self._added = [t.content for t in self._exact.get_added_tokens_decoder().values()]
        for token in self._added:
            ranks.pop(token.encode(), None)
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * self._exact.get_vocab_size()
        for piece, k in ranks.items():
            self.pieces[k] = piece
        self.lengths = np.array([len(piece) for piece in self.pieces])

    def encode(self, text: str, added: bool = False) -> list[int]:
        """The ids of ``text``; with ``added``, the strings of added tokens in it become those tokens."""
        if added and any(token in text for token in self._added):
            return self._slowly(text, added=True)
        if len(text) >= 20_000 and _LONG_SPACE.search(text):
            return self._slowly(text, added=False)
        return self._fast.encode_ordinary(text)

    def _slowly(self, text: str, added: bool) -> list[int]:
        self._exact.encode_special_tokens = not added
        return self._exact.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=2)
def byte_tokens(vocabulary: str) -> ByteTokens:
    return ByteTokens(vocabulary)
