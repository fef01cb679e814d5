"""How the tokens of two vocabularies line up over the same texts.

Both vocabularies (A, byte-level; B, pieces with byte fallback) cut the same bytes: a space and the text.
An as-of merge gives every token start the token of the other side that covers it.  Two tokens overlap
exactly if one covers the start of the other, so the merges of both directions together list all overlaps.
Where both sides have a token end, a group of tokens ends that stand for the same bytes.

Offsets run on over the texts of a slice, which makes them a key of document and byte: no token covers
the start of one in another document.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .tokens import vocabulary
from .words import text_slices

PIECES = "piece_bpe_32k.model"
#: Different pairs of ids whose counts are copied to every task (16 bytes each); more are joined.
COPIED_PAIRS = 4_000_000
#: Pairs that a task gathers before it adds up equal ones.
GATHERED = 4_000_000
#: A pair of ids is one number: A's id times this plus B's.
_B_IDS = 1 << 16


class Pieces:
    """The ids of vocabulary B and the bytes they stand for."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        one_byte = re.compile("<0x([0-9A-F]{2})>").fullmatch
        self.token_bytes = [bytes.fromhex(m[1]) if (m := one_byte(p)) else p.replace("▁", " ").encode() for p in pieces]

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@functools.lru_cache(maxsize=2)
def pieces(folder: str | None = None) -> Pieces:
    """The pieces in ``folder`` (by default the one that ``TOKENIZER_DIR`` names), read once per process."""
    return Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES))


class Encoder:
    """Both vocabularies with what is looked up per id."""

    def __init__(self, folder: str | None):
        self.a, self.b = vocabulary(folder), pieces(folder)
        self.sizes = [np.array([len(t) for t in side.token_bytes]) for side in (self.a, self.b)]
        self.n = max(map(len, self.sizes))
        self.written = [f"{mark}{i}" for mark in ",;|" for i in range(self.n)]

    def ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both sides; none if a side does not give the text's bytes back."""
        if not text:
            return [], []
        whole, sides = f" {text}".encode(), (self.a.plain_ids(f" {text}"), self.b.ids(text))
        same = all(b"".join(map(v.token_bytes.__getitem__, ids)) == whole for v, ids in zip((self.a, self.b), sides))
        return sides if same else ([], [])


def _covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For every start the place of the other side's last token that begins there or before."""
    left = pd.DataFrame({"at": starts})
    return pd.merge_asof(left, pd.DataFrame({"at": others, "place": np.arange(len(others))}), on="at")["place"].to_numpy()


def align(texts: list[str | None], encoder: Encoder) -> tuple[np.ndarray, list[str], list[bytes], list[bytes]]:
    """Per text: numbers of A tokens, B tokens and groups; the groups as text; its pairs of overlapping ids and how often each occurs."""
    sides = [encoder.ids(text) for text in texts]
    n = np.array([[len(a), len(b)] for a, b in sides], dtype=np.int64).reshape(-1, 2)
    ids = [np.fromiter((i for pair in sides for i in pair[side]), np.int64, n[:, side].sum()) for side in (0, 1)]
    if not len(ids[0]):
        return np.column_stack([n, n[:, 0]]), [""] * len(n), [b""] * len(n), [b""] * len(n)
    starts = [np.cumsum(sizes[i]) - sizes[i] for i, sizes in zip(ids, encoder.sizes)]
    doc = [np.repeat(np.arange(len(n)), n[:, side]) for side in (0, 1)]
    b_at_a, a_at_b = _covering(starts[0], starts[1]), _covering(starts[1], starts[0])
    opens = [starts[1][b_at_a] == starts[0], starts[0][a_at_b] == starts[1]]  # where a group begins
    groups = np.bincount(doc[0][opens[0]], minlength=len(n))

    # Pairs with a common start are found from both sides and count once.
    rest = np.flatnonzero(~opens[1])
    pair = np.append(ids[0] * _B_IDS + ids[1][b_at_a], ids[0][a_at_b[rest]] * _B_IDS + ids[1][rest])
    keys, times = np.unique(np.append(doc[0], doc[1][rest]) << 32 | pair, return_counts=True)
    cuts = np.searchsorted(keys >> 32, np.arange(len(n) + 1))
    packed = [[v[s:e].astype("<u4").tobytes() for s, e in zip(cuts, cuts[1:])] for v in (keys, times)]

    # A group's A tokens stand before its B tokens.
    first = [np.append(np.flatnonzero(o), len(o)) for o in opens]
    group = [np.cumsum(o) - 1 for o in opens]
    order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
    order[np.arange(len(ids[0])) + first[1][group[0]]] = ids[0] + np.where(opens[0], encoder.n, 0)
    order[np.arange(len(ids[1])) + first[0][group[1] + 1]] = ids[1] + np.where(opens[1], 2 * encoder.n, 0)
    order, ends = order.tolist(), np.cumsum(n.sum(axis=1)).tolist()
    lines = ["".join(map(encoder.written.__getitem__, order[s:e]))[1:] for s, e in zip([0, *ends], ends)]
    return np.column_stack([n, groups]), lines, *packed


def align_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every document's ``n_a, n_b, n_groups`` and its ``groups``, as ``a1,a2|b1;a3|b2,b3`` in decimal ids.

    ``pairs`` and ``times`` hold the pairs of overlapping ids and their numbers for ``count_links``; ``row`` tells
    rows apart.  NULL and empty texts have no tokens, nor do texts that a vocabulary does not give back byte by
    byte.  Special tokens' strings are ordinary text.  ``doc_id`` may be NULL or repeat; other columns are dropped.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = Encoder(folder), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, stop in text_slices(batch["text"], 2 << 20):
                part = batch.slice(start, stop - start)
                sizes, *found = align(part["text"].to_pylist(), encoder)
                columns = [pa.array(np.arange(row, row + len(sizes))), part["doc_id"], *map(pa.array, sizes.T)]
                kinds = (pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(columns + [pa.array(v, k) for v, k in zip(found, kinds)], names)
                row += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, pairs binary, times binary")


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a batch, their numbers, and how many pairs each row has."""
    pairs, times = (np.frombuffer(b"".join(batch[c].to_pylist()), dtype="<u4").astype(np.int64) for c in ("pairs", "times"))
    return pairs, times, np.array([len(p.as_py()) // 4 for p in batch["pairs"]], dtype=np.int64)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, b, count, best``: links of each pair of ids over all documents, and whether B's id has no more with another."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            total = np.bincount(place, np.concatenate([t for _, t in held])).astype(np.int64)
            held[:] = [(pairs, total)]
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "count"])

        for batch in batches:
            held.append(_unpacked(batch)[:2])
            if sum(len(p) for p, _ in held) > GATHERED:
                added = flush()
                if added.num_rows > GATHERED // 2:
                    held.clear()
                    yield added
        if held:
            yield flush()

    counts = aligned.select("pairs", "times").mapInArrow(summed, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = stored(counts.withColumn("b", F.col("pair") % _B_IDS), "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its pairs.

    A link is a pair of overlapping tokens; its count is the number of links between the same two ids in all
    documents.  ``n_best`` counts the links whose count is the highest of their B id, ties included.
    ``aligned`` is read twice and comes from a stored table.
    """
    counts = stored(_pair_counts(aligned), "best-pairs")
    kept = [c for c in aligned.columns if c not in ("row", "pairs", "times")]
    sums = ["n_links", "n_best", "count_sum"]
    if counts.count() > COPIED_PAIRS:

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, times, n = _unpacked(batch)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["row"].to_numpy(), n)), pa.array(pairs), pa.array(times)], ["row", "pair", "n"])

        links = aligned.select("row", "pairs", "times").mapInArrow(listed, "row long, pair long, n long").join(counts, "pair")
        totals = links.groupBy("row").agg(
            F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"))
        return aligned.join(totals, "row", "left").select(*kept, *[F.coalesce(s, F.lit(0)).alias(s) for s in sums])

    known = counts.toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "count", "best")])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = shared.value
        for batch in batches:
            pairs, times, n = _unpacked(batch)
            place, ends = np.searchsorted(pair, pairs), np.append(0, np.cumsum(n))
            per_row = lambda values: np.diff(np.append(0, np.cumsum(values))[ends])
            values = [per_row(times), per_row(times * best[place]), per_row(times * count[place])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, values)], [*kept, *sums])

    kinds = [f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept] + [f"{s} long" for s in sums]
    return aligned.mapInArrow(looked_up, ", ".join(kinds))
