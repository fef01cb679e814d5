"""Hierarchical packing of documents into training sequences of several context sizes.

A document's tokens fill whole sequences of the longest size first.  The rest goes to the
smallest context size that holds it.  Every size is packed from the longest to the shortest:
a rest opens a sequence and documents of shorter sizes fill its gap, the largest that fit first,
the last one cut to measure.  Without fillers left, the rest itself is cut at half the size and
moves down.  So every sequence is full, except one per task that is padded.

Each task packs its own documents in bounded blocks, so nothing is shuffled.  Sequences of a
block are dealt to training steps of about equal token counts and mixed context sizes.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import vocabulary

#: Context sizes; powers of two.
CONTEXT_SIZES = (2048, 1024, 512, 256)
#: Ends every document.
SEPARATOR = 1
#: Tokens that a task gathers before it packs them, and tokens in a training step.
BLOCK_TOKENS = 2_000_000
STEP_TOKENS = 131_072

#: (document, start, length)
Piece = tuple[int, int, int]


def pack(lengths: list[int], sizes: tuple[int, ...] = CONTEXT_SIZES) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences, as lists of pieces of documents, and the pieces left over (together
    shorter than the smallest size)."""
    longest, smallest = sizes[0], sizes[-1]
    sequences: list[list[Piece]] = []
    rests: list[tuple[int, int, int]] = []  # (length, document, start), ascending
    for doc, length in enumerate(lengths):
        whole = length // longest * longest
        sequences += [[(doc, at, longest)] for at in range(0, whole, longest)]
        if length > whole:
            rests.append((length - whole, doc, whole))
    rests.sort()
    for size in sizes:
        below = size // 2 if size > smallest else 0
        while rests and rests[-1][0] > below:
            length, doc, start = rests.pop()
            fillers = []
            gap = size - length
            while gap and rests:
                fit = bisect_right(rests, (gap, float("inf"), 0)) - 1
                if fit >= 0:
                    part = rests.pop(fit)
                else:
                    much, other, at = rests.pop(bisect_left(rests, (gap,)))
                    part = (gap, other, at)
                    insort(rests, (much - gap, other, at + gap))
                fillers.append(part)
                gap -= part[0]
            if not gap:
                sequences.append([(d, at, n) for n, d, at in [(length, doc, start), *fillers]])
                continue
            for part in fillers:
                insort(rests, part)
            if size == smallest:
                return sequences, [(d, at, n) for n, d, at in [*rests, (length, doc, start)]]
            half = size // 2
            sequences.append([(doc, start, half)])
            if length > half:
                insort(rests, (length - half, doc, start + half))
    return sequences, []


def balanced_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for every sequence: longest first, each to the step with the fewest tokens."""
    steps = [(0, k) for k in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, step = heapq.heappop(steps)
        out[i] = step
        heapq.heappush(steps, (tokens + sizes[i], step))
    return out


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, sizes: tuple[int, ...] = CONTEXT_SIZES,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of documents and their places in sequences, one row per piece.

    ``doc_id``; ``start``, ``length``: the piece within its document's tokens; ``ids_crc32`` of
    its token ids (little-endian, 32 bits each); ``doc_tokens`` with the separator;
    ``sequence_id`` and ``offset``: its place; ``context_size``; ``step_id``.  A NULL text is empty and
    so one separator.  A repeated row is packed again.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size", "step_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(tokenizer_folder).id_array
        sequence = step = TaskContext.get().partitionId() << 32
        block: list[tuple] = []  # (doc_id, tokens of the document, position of these ids in it, ids)
        gathered, kind = 0, None

        def rows(sequences: list[list[Piece]], size_of) -> pa.RecordBatch:
            nonlocal sequence, step
            lengths = [size_of(pieces) for pieces in sequences]
            steps = balanced_steps(lengths)
            out, ids = [], []
            for pieces, size, group in zip(sequences, lengths, steps):
                offset = 0
                for doc, at, n in pieces:
                    doc_id, total, before, tokens = block[doc]
                    ids.append(doc_id)
                    out.append((before + at, n, zlib.crc32(tokens[at : at + n]), total, sequence, offset, size, step + group))
                    offset += n
                sequence += 1
            step += max(steps, default=-1) + 1
            values = np.array(out, dtype=np.int64).reshape(-1, len(columns))
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, values.T)], ["doc_id", *columns])

        for batch in batches:
            kind = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
                block.append((doc_id, len(ids), 0, ids))
                gathered += len(ids)
                if gathered >= block_tokens:
                    sequences, left = pack([len(b[3]) for b in block], sizes)
                    yield rows(sequences, lambda pieces: sum(p[2] for p in pieces))
                    block = [(block[d][0], block[d][1], block[d][2] + at, block[d][3][at : at + n].copy()) for d, at, n in left]
                    gathered = sum(len(b[3]) for b in block)
        if block:
            sequences, left = pack([len(b[3]) for b in block], sizes)
            yield rows(sequences, lambda pieces: sum(p[2] for p in pieces))
            if left:
                yield rows([left], lambda pieces: sizes[0])

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in columns))
