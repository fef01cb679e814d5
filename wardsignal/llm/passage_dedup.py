"""Repeated passages by matching every run of words.

Every run of ``BLOCK_WORDS`` words of every document is a block, indexed with the smallest id of
a document that holds it.  A block is known if a document with a smaller id holds it too, and
words inside known blocks are repeats.  Neighbouring known blocks with the same smallest
document form a phrase; its blocks may lie in different places of that document.

Blocks travel as 64-bit numbers, packed by the thousand and dealt by number, so each task indexes
an even share of them.  A task first settles repeats among its own documents and sends a block once,
however many of them hold it.  What is found returns packed by document, to where the texts are parsed.  Two different blocks share a number with a chance of 2**-64.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import default_partitions
from .words import run_numbers, text_slices, word_numbers

BLOCK_WORDS = 13
#: Text that a task compares within itself before it sends blocks.
GATHERED_BYTES = 16 << 20
#: Stands for a NULL id: after all others.
_LAST = np.iinfo(np.int64).max

_PACKED = "share int, known boolean, docs binary, counts binary, places binary, numbers binary"


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the shuffle's compression finds the empty ones."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _blocks(texts: pa.Array, docs: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, document and first word of every block, in order of the text."""
    found = []
    for start, stop in text_slices(texts):
        numbers, first = word_numbers(texts.slice(start, stop - start))
        sizes = np.diff(first)
        place = np.arange(len(numbers)) - np.repeat(first[:-1], sizes)
        whole = (np.repeat(sizes, sizes) - place >= words)[: max(0, len(numbers) - words + 1)]
        at = np.flatnonzero(whole)
        found.append((run_numbers(numbers, words)[at], np.repeat(docs[start:stop], sizes)[at], place[at].astype(np.uint32)))
    return tuple(np.concatenate(part) for part in zip(*found))


def _earliest(numbers: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each block, the smallest document among those with the same number."""
    order = np.argsort(numbers, kind="stable")
    ordered = numbers[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
    out = np.empty_like(docs)
    if len(order):
        out[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(first, append=len(order)))
    return out


def _dealt(share: np.ndarray, docs, places, values, known: bool) -> Iterator[dict]:
    """One packed row per share, of entries in order of document and place."""
    order = np.argsort(share, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
        if len(part):
            own = docs[part]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            yield {
                "share": int(share[part[0]]), "known": known, "docs": _packed(own[first]),
                "counts": _packed(np.diff(first, append=len(own)).astype(np.uint32)),
                "places": _packed(np.diff(places[part], prepend=np.uint32(0))), "numbers": _packed(values[part]),
            }


def _entries(rows: list[dict], kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, places and values of packed rows."""
    parts = [(np.repeat(_unpacked(r["docs"], np.int64), _unpacked(r["counts"], np.uint32)),
              np.cumsum(_unpacked(r["places"], np.uint32), dtype=np.uint32), _unpacked(r["numbers"], kind)) for r in rows]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, kind)
    return tuple(np.concatenate(x) for x in zip(*parts))


def _home(docs: np.ndarray, shares: int) -> np.ndarray:
    """The share of documents in which a document is parsed; ``home_of`` is the same in SQL."""
    own, at = np.unique(docs, return_inverse=True)
    return np.array([zlib.crc32(str(d).encode()) % shares for d in own.tolist()], dtype=np.int64)[at]


def home_of(doc: str, shares: int) -> Column:
    return (F.crc32(F.col(doc).cast("string")) % shares).cast("int")


def repeated_blocks(docs: DataFrame, shares: int, words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks that a document with a smaller id holds too, packed by the share of documents that
    they belong to: the position of a block's first word and the id of such a document."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc"].to_numpy()
            for start, stop in text_slices(batch["text"], GATHERED_BYTES):
                numbers, own, places = _blocks(batch["text"].slice(start, stop - start), ids[start:stop], words)
                source = _earliest(numbers, own)
                share = ((numbers >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
                for known in (True, False):
                    at = np.flatnonzero((source < own) == known)
                    for row in _dealt(share[at], own[at], places[at], (source if known else numbers)[at], known):
                        yield pa.RecordBatch.from_pylist([row], schema=packed)

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own, places, sources = _entries([r for r in rows if r["known"]], np.int64)
        asked, asked_places, numbers = _entries([r for r in rows if not r["known"]], np.uint64)
        source = _earliest(numbers, asked)
        at = source < asked
        own, places, sources = (np.concatenate(x) for x in ((own, asked[at]), (places, asked_places[at]), (sources, source[at])))
        order = np.lexsort((places, own))
        own = own[order]
        return pa.Table.from_pylist(list(_dealt(_home(own, shares), own, places[order], sources[order], True)), schema=packed)

    packed = pa.schema([("share", pa.int32()), ("known", pa.bool_()), *[(c, pa.binary()) for c in ("docs", "counts", "places", "numbers")]])
    return docs.mapInArrow(send, _PACKED).groupBy("share").applyInArrow(settle, _PACKED)


def phrases(places: np.ndarray, sources: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and source of each phrase that known blocks make up."""
    order = np.argsort(places, kind="stable")
    places, sources = places[order], sources[order]
    once = np.concatenate([[True], places[1:] != places[:-1]])
    places, sources = places[once], sources[once]
    begins = np.concatenate([[True], (places[1:] != places[:-1] + 1) | (sources[1:] != sources[:-1])])
    first = np.flatnonzero(begins)
    return places[first], np.diff(first, append=len(places)) + words - 1, sources[first]


def remove_repeated_passages(docs: DataFrame, words: int = BLOCK_WORDS) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, kept_text, phrases``.

    ``kept_text`` holds the words outside all phrases, joined by one space.  ``phrases`` are
    ``(start, length, source)`` in words.  Only other documents with smaller ids count; of the rows
    that share an id each is parsed, but none repeats the other.  A NULL id comes last; a NULL
    text has no words.  Ids are whole numbers.
    """
    shares = default_partitions(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), "text")
    known = repeated_blocks(texts.select("doc", "text"), shares, words)

    def parse(texts: pa.Table, known: pa.Table) -> pa.Table:
        own, places, sources = _entries(known.to_pylist(), np.int64)
        order = np.argsort(own, kind="stable")
        own, places, sources = own[order], places[order], sources[order]
        ids = texts["doc"].to_numpy()
        sizes, removed, kept, found = [], [], [], []
        for text, low, high in zip(texts["text"], np.searchsorted(own, ids), np.searchsorted(own, ids, side="right")):
            split = text.as_buffer().to_pybytes().split() if text.is_valid else []
            sizes.append(len(split))
            found.append([])
            if high > low:
                stays = np.ones(len(split), dtype=bool)
                for at, n, source in zip(*phrases(places[low:high].astype(np.int64), sources[low:high], words)):
                    stays[at : at + n] = False
                    found[-1].append({"start": int(at), "length": int(n), "source": int(source)})
                split = list(compress(split, stays.tolist()))
            removed.append(sizes[-1] - len(split))
            kept.append(b" ".join(split))
        return pa.table(
            [texts["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(found, phrase_list)],
            ["doc_id", "n_words", "n_removed", "kept_text", "phrases"],
        )

    phrase_list = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())]))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("share", home_of("doc", shares)).groupBy("share").cogroup(known.groupBy("share")).applyInArrow(
        parse, f"doc_id {id_type}, n_words long, n_removed long, kept_text string, "
        "phrases array<struct<start: long, length: long, source: long>>",
    )
