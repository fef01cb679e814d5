"""Token counts that follow edits without encoding a text again.

A text is cut into leaves at places where its tokens always part: before white space that follows
another sign, and where letters, digits and punctuation marks meet.  A segment tree over the leaves holds sums of characters and tokens.  An edit finds
its leaves by the character sums, and only those are encoded again, together with a neighbour
where the edit removed the parting place between them.  Then the sums above change.

Trees are stored as the leaves' characters and tokens, so later edits of a known document start
from them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .tokens import vocabulary
from .words import text_slices

#: Characters in a leaf, at least.
LEAF_CHARS = 256
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-яぁ-ゔァ-ヺ一-龥가-힣ก-ะ]"
#: Without the apostrophe, which joins letters, and the bar, which stands inside special tokens.
_MARK = r"[!-&(-/:-@\[-`{}~、。，！？；：「」『』（）《》“”…—\u0e34-\u0e3a]"
#: Neighbours that never share a token.
_APART = [(r"\S", r"[ \t\n\r]"), (_LETTER, "[0-9]"), ("[0-9]", _LETTER),
          *[pair for kind in (_LETTER, "[0-9]") for pair in ((kind, _MARK), (_MARK, kind))]]
_MEETING = re.compile("|".join(left + right for left, right in _APART))
_PARTS = re.compile(rf"(?s).{{{LEAF_CHARS},}}?(?:{'|'.join(f'(?<={left})(?={right})' for left, right in _APART)})|.+")


class CountTree:
    """Token counts of a text under edits.  ``encoded_chars`` counts the characters encoded so far."""

    def __init__(self, text: str, encode: Callable[[str], list], chars: list[int] | None = None, tokens: list[int] | None = None):
        self._encode, self.encoded_chars, self._touched = encode, 0, set()
        if chars is None:
            self.leaves = _PARTS.findall(text)
            tokens = [self._count(leaf) for leaf in self.leaves]
        else:
            ends = [0]
            for n in chars:
                ends.append(ends[-1] + n)
            self.leaves = [text[a:b] for a, b in zip(ends, ends[1:])]
        self._size = 1 << max(0, len(self.leaves) - 1).bit_length()
        self._chars, self._tokens = [0] * (2 * self._size), [0] * (2 * self._size)
        for i, (leaf, count) in enumerate(zip(self.leaves, tokens)):
            self._chars[self._size + i], self._tokens[self._size + i] = len(leaf), count
        for i in range(self._size - 1, 0, -1):
            self._sum(i)

    @property
    def tokens(self) -> int:
        """Tokens of the text; encodes each leaf that edits touched since the last call once."""
        for leaf in sorted(self._touched):
            self._tokens[self._size + leaf] = self._count(self.leaves[leaf])
            self._sum_above(leaf)
        self._touched.clear()
        return self._tokens[1]

    def leaf_sums(self) -> tuple[list[int], list[int]]:
        """Characters and tokens of every leaf, as of the last look at ``tokens``."""
        at = slice(self._size, self._size + len(self.leaves))
        return self._chars[at], self._tokens[at]

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        if not self.leaves:
            self.leaves = [""]
        first, before = self._find(start)
        last, after = self._find(end)
        text = self.leaves[first][:before] + new + self.leaves[last][after:]
        low, high = first - 1, last + 1
        while low >= 0 and not self._part(self.leaves[low], text):
            text, first, low = self.leaves[low] + text, low, low - 1
        while high < len(self.leaves) and not self._part(text, self.leaves[high]):
            text, last, high = text + self.leaves[high], high, high + 1
        for i in range(first, last + 1):
            self._set(i, text if i == first else "")

    @staticmethod
    def _part(left: str, right: str) -> bool:
        return bool(left and right and _MEETING.match(left[-1] + right[0]))

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self._encode(text)) if text else 0

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the place ``at``, and the place within it."""
        i, at = 1, min(at, self._chars[1])
        while i < self._size:
            i *= 2
            if at > self._chars[i]:
                at -= self._chars[i]
                i += 1
        leaf = min(i - self._size, len(self.leaves) - 1)
        return leaf, min(at, len(self.leaves[leaf]))

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        self._chars[self._size + leaf] = len(text)
        self._touched.add(leaf)
        self._sum_above(leaf)

    def _sum_above(self, leaf: int) -> None:
        i = self._size + leaf
        while i > 1:
            i //= 2
            self._sum(i)

    def _sum(self, i: int) -> None:
        self._chars[i] = self._chars[2 * i] + self._chars[2 * i + 1]
        self._tokens[i] = self._tokens[2 * i] + self._tokens[2 * i + 1]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of each batch with a few MB of text, so that few trees are in memory at once."""
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            yield batch.slice(start, stop - start)


def count_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """The input's ``doc_id`` and ``text`` with ``leaf_chars`` and ``leaf_tokens``, the tree's leaves.

    Their sums are the text's characters and tokens.  A NULL text has no leaves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(tokenizer_folder).ids
        for batch in _slices(batches):
            sums = [CountTree(t or "", encode).leaf_sums() for t in batch["text"].to_pylist()]
            leaves = [pa.array([s[k] for s in sums], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *leaves], ["doc_id", "text", "leaf_chars", "leaf_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, text string, leaf_chars array<int>, leaf_tokens array<int>")


def recount_edited(counted: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per row of ``counted``, which has the columns of ``count_tokens`` and ``edits``.

    ``edits`` is an array of ``(start, end, replacement)`` in code points of ``text``; of edits that
    overlap the first counts.  Returns ``doc_id, tokens_before, tokens_after, encoded_chars`` and the
    edited text's ``text``, ``leaf_chars`` and ``leaf_tokens``.
    """
    def edited(text: str | None, chars: list | None, tokens: list | None, edits: list | None, encode: Callable) -> tuple:
        tree = CountTree(text or "", encode, chars or [], tokens or [])
        before, apart, done = tree.tokens, [], 0
        for edit in sorted(edits or [], key=lambda e: (e["start"], e["end"])):
            if edit["start"] >= done and edit["end"] >= edit["start"]:
                apart.append(edit)
                done = edit["end"]
        for edit in reversed(apart):
            tree.replace(edit["start"], edit["end"], edit["replacement"] or "")
        after = tree.tokens
        return before, after, tree.encoded_chars, "".join(tree.leaves), *tree.leaf_sums()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(tokenizer_folder).ids
        kinds = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int32())] * 2
        names = ["doc_id", "tokens_before", "tokens_after", "encoded_chars", "text", "leaf_chars", "leaf_tokens"]
        for batch in _slices(batches):
            inputs = [batch[c].to_pylist() for c in ("text", "leaf_chars", "leaf_tokens", "edits")]
            rows = [edited(*row, encode) for row in zip(*inputs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]], names)

    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.select("doc_id", "text", "leaf_chars", "leaf_tokens", "edits").mapInArrow(
        run, f"doc_id {id_type}, tokens_before long, tokens_after long, encoded_chars long, text string, "
        "leaf_chars array<int>, leaf_tokens array<int>",
    )
