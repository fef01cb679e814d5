"""Token ids of the byte-level BPE vocabulary ``byte_bpe_50k``.

Two installed libraries read this vocabulary and give the same ids; the one that works on
ranks takes a quarter of the time.  It encodes texts of Latin letters and common signs, where
both split words alike.  Other texts go to the library that owns the JSON file, because the two
know different versions of the Unicode letter tables.  So do texts with very long runs of white
space, on which the faster one gives up.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import tiktoken
import tokenizers

#: Where a text is split before it is encoded; parts never share a token.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_UNCOMMON = re.compile("[^\t\n\r -~¡-¬®-ɏ‐-‧€]")
#: White space that the faster library still splits; it fails beyond a million.
_LONGEST_SPACE = 500_000
_TOO_LONG = re.compile(r"\s{%d}" % _LONGEST_SPACE)


class Vocabulary:
    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._file = os.path.join(folder, "byte_bpe_50k.json")

    @functools.cached_property
    def _whole(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(self._file)

    @functools.cached_property
    def _plain(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_file(self._file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> list[int]:
        """The ids of a text.  None are added, but a special token's string in the text is that token."""
        if "<|endoftext|>" in text:
            return self._whole.encode(text, add_special_tokens=False).ids
        return self.plain_ids(text)

    def plain_ids(self, text: str) -> list[int]:
        """The ids of a text in which special tokens' strings are ordinary text."""
        if _UNCOMMON.search(text) or (len(text) >= _LONGEST_SPACE and _TOO_LONG.search(text)):
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._ranks.encode_ordinary(text)

    @functools.cached_property
    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        known = self._ranks
        return [known.decode_single_token_bytes(i) for i in range(known.n_vocab)] + [b"<|endoftext|>"]

    def id_array(self, text: str) -> np.ndarray:
        return np.array(self.ids(text), dtype="<u4")


@functools.lru_cache(maxsize=2)
def vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder`` (by default the one that ``TOKENIZER_DIR`` names), read once per process."""
    return Vocabulary(folder or os.environ["TOKENIZER_DIR"])
