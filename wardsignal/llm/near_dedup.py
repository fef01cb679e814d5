"""Near-duplicate documents by one-permutation MinHash.

1. Every text becomes the set of its runs of five words, one pass of hashing puts each
   run into one of ``BINS`` bins, and a bin keeps its smallest number.  An empty bin takes
   the value of another bin, drawn anew for each bin, which keeps the chance that two
   documents agree in a bin equal to the similarity of their sets (optimal densification).
2. Bins form bands.  Documents that agree in a whole band share a bucket, and each bucket
   points its documents at its smallest one: a star, so candidates grow with the
   documents, not with their pairs.  Documents around one centre form a cell.
3. Inside a cell, full sets decide which documents are linked.  Two documents that share a
   bucket share its centre's cell, so no pair of a bucket goes untested; a document that is
   linked already is only compared with those that aren't.  A cell whose sets are too large
   for one task is dealt into parts, and its centre goes to each.  Members that links join to
   the centre need no more; only the others then meet all parts.  So what is sent grows with
   a group of similar texts, not with its square.
4. Links join up to components.

At a similarity of 0.85, two sets miss each other in all 32 bands of 4 bins with a chance of
about 10**-10; at 0.8, 10**-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import stored
from .words import mix, run_numbers, text_slices, word_numbers

RUN_WORDS = 5
BINS = 128
BAND_BINS = 4
#: Runs of words that a cell may hold before it is dealt into parts (8 bytes each).
CELL_RUNS = 2_000_000

_EMPTY = np.uint64(2**64 - 1)
_EDGES = (np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)).astype(np.uint64)
#: For every bin, the order in which it looks for a value when it is empty.
_LENDERS = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)
_FACTORS = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)


def run_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct word runs of each text, A-Z read as a-z.  A shorter text is one run
    of all its words; a text without words, or NULL, has none."""
    for start, stop in text_slices(texts):
        numbers, first = word_numbers(texts.slice(start, stop - start), lower=True)
        runs = run_numbers(numbers, RUN_WORDS)
        for at, to in zip(first[:-1].tolist(), first[1:].tolist()):
            short = to - at < RUN_WORDS
            yield np.unique(run_numbers(numbers[at:to], to - at) if short and to > at else runs[at : max(at, to - RUN_WORDS + 1)])


def signature_bins(runs: np.ndarray) -> np.ndarray:
    """The smallest run of each bin; bins divide the 64-bit numbers evenly."""
    at = np.searchsorted(runs, _EDGES)
    value = np.append(runs, _EMPTY)[at]
    return np.where(np.diff(at, append=len(runs)) > 0, value, _EMPTY)


def densified(bins: np.ndarray) -> np.ndarray:
    """Signatures (one row each, none all empty) with every empty bin filled from another."""
    out = bins.copy()
    row, column = np.nonzero(bins == _EMPTY)
    for turn in range(BINS):
        if not len(row):
            break
        value = bins[row, _LENDERS[column, turn]]
        found = value != _EMPTY
        out[row[found], column[found]] = value[found]
        row, column = row[~found], column[~found]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and signature; the band is part of the key."""
    weighed = mix(signatures * _FACTORS).reshape(len(signatures), BINS // BAND_BINS, BAND_BINS)
    return mix(weighed.sum(axis=2, dtype=np.uint64))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _set_ids(runs: np.ndarray) -> tuple[int, int]:
    mixed = mix(runs)
    return int(mixed.sum(dtype=np.uint64).view(np.int64)), int(mix(mixed ^ _FACTORS[0]).sum(dtype=np.uint64).view(np.int64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, bins = [], [], []
        for runs in run_sets(batch["text"]):
            sizes.append(len(runs))
            ids.append(_set_ids(runs))
            if len(runs):
                bins.append(signature_bins(runs))
        keys = band_keys(densified(np.array(bins, dtype=np.uint64).reshape(-1, BINS)))
        ends = np.concatenate([[0], np.cumsum(np.array(sizes, dtype=np.int64) > 0)]) * (BINS // BAND_BINS)
        ids = np.array(ids, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), _long(ids[:, 0]), _long(ids[:, 1]),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _long(keys.reshape(-1)))],
            ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"],
        )


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for start, stop in text_slices(batch["text"]):
            sets = list(run_sets(batch["text"].slice(start, stop - start)))
            yield pa.RecordBatch.from_arrays(
                [batch["node"].slice(row, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary()),
                 batch["cells"].slice(row, len(sets))],
                ["node", "runs", "cells"],
            )
            row += len(sets)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly those sets which links of ``percent`` similarity connect.

    A set that is reached looks for links among the sets not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    runs = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    own = np.split(runs, np.cumsum(sizes)[:-1])
    open_ = np.ones(len(sets), dtype=bool)
    marked = np.zeros(runs.max(initial=-1) + 1, dtype=bool)
    links = []
    for root in range(len(sets)):
        reached = [root] if open_[root] else []
        open_[root] = False
        while reached and open_.any():
            here = reached.pop()
            marked[own[here]] = True
            shared = np.bincount(owner[marked[runs]], minlength=len(sets))
            marked[own[here]] = False
            found = np.flatnonzero(open_ & (100 * shared >= percent * (sizes + sizes[here] - shared)))
            if len(found):
                links += [(here, int(i)) for i in found]
                reached += found.tolist()
                open_[found] = False
                left = open_[owner]
                runs, owner = runs[left], owner[left]
    return links


def document_key() -> Column:
    """Tells documents apart by id and text, as an id may be NULL or have several texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _numbers_below(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def deal_cells(stars: DataFrame, cell_runs: int) -> DataFrame:
    """``centre, node, n_shingles`` with the member's ``part`` of its cell and the number of ``parts``."""
    # Stored, so that Spark may split the star of a large group when it joins the two.
    parts = stored(stars.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / cell_runs).alias("parts")), "cell-parts")
    return stars.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))


def home_cells(dealt: DataFrame) -> DataFrame:
    """``node, cell``: each member in its part, the centre in all parts."""
    part = F.when(F.col("node") == F.col("centre"), _numbers_below("parts")).otherwise(F.array("part"))
    return dealt.select("node", "centre", (F.col("parts") > 1).alias("dealt"), F.explode(part).alias("part")).select(
        "node", F.struct("centre", "part", F.lit(0).cast("long").alias("chunk"), "dealt").alias("cell")
    )


def crossing_cells(dealt: DataFrame, apart: DataFrame, cell_runs: int) -> DataFrame:
    """``node, cell`` in which the members ``apart`` (``centre, node``) meet all members of their cells.

    They are cut into chunks of about ``cell_runs`` runs, and each chunk meets each part.
    """
    apart = dealt.join(apart, ["centre", "node"])
    chunks = stored(apart.groupBy("centre").agg(F.ceil(F.sum("n_shingles") / cell_runs).alias("chunks")), "cell-chunks")
    everyone = dealt.join(chunks, "centre").select("node", "centre", "part", F.explode(_numbers_below("chunks")).alias("chunk"))
    guests = apart.join(chunks, "centre").select(
        "node", "centre", F.explode(_numbers_below("parts")).alias("part"), F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).alias("chunk")
    )
    return everyone.union(guests).distinct().select("node", F.struct("centre", "part", "chunk", F.lit(False).alias("dealt")).alias("cell"))


def _links(texts: DataFrame, lenders: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the members of each cell.

    For each member of a dealt cell that they don't join to its centre, ``a`` and ``b`` are the
    member, and ``apart_from`` is the centre.
    """
    members = cells.groupBy("node").agg(F.collect_list("cell").alias("cells")).join(lenders, "node")
    cell_type = members.schema["cells"].dataType.simpleString()
    # Members grow with the corpus, so they are never sent to every executor, however few there are.
    found = texts.join(members.hint("merge"), "key").select("node", "text", "cells").mapInArrow(
        _member_sets, f"node long, runs binary, cells {cell_type}"
    )

    def link(table: pa.Table) -> pa.Table:
        first = {}
        for node, runs in zip(table["node"].to_pylist(), table["runs"]):
            first.setdefault(node, np.frombuffer(runs.as_buffer(), dtype=np.uint64))
        nodes = sorted(first)
        pairs = [(nodes[a], nodes[b]) for a, b in linked_pairs([first[i] for i in nodes], percent)]
        cell, apart = table["cell"][0].as_py(), []
        if cell["dealt"]:
            joined = {cell["centre"]}
            for a, b in pairs:  # a link's first end was reached before its second
                if a in joined:
                    joined.add(b)
            apart = [i for i in nodes if i not in joined]
        columns = [a for a, _ in pairs] + apart, [b for _, b in pairs] + apart, [None] * len(pairs) + [cell["centre"]] * len(apart)
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["a", "b", "apart_from"])

    return found.select("node", "runs", F.explode("cells").alias("cell")).groupBy("cell").applyInArrow(link, "a long, b long, apart_from long")


def _first_copies(docs: DataFrame, percent: int, cell_runs: int) -> DataFrame:
    """``key, n_shingles, first`` of every row: its ``document_key`` and that of the document that stays for it."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"
    sets = stored(texts.mapInArrow(_signatures, schema), "document-sets")

    # Each distinct set is a node, and one document that has it lends its text.  NULL ids come last.
    same = ["set_a", "set_b"]
    key = F.struct("doc_id", "text_hash")
    distinct = sets.filter("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), key.alias("key"))).alias("lender"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
    )
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    banded = distinct.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    centres = banded.groupBy("bucket").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = banded.join(centres, "bucket").select("centre", "node", "n_shingles").distinct()
    stars = stored(stars, "stars")

    def linked(cells: DataFrame) -> DataFrame:
        return _links(texts.select(key.alias("key"), "text"), distinct.select("node", "lender.key"), cells, percent)

    dealt = deal_cells(stars, cell_runs)
    links = linked(home_cells(dealt))
    if not dealt.filter("parts > 1").isEmpty():
        links = stored(links, "links-in-parts")
        apart = links.filter("apart_from is not null").select(F.col("apart_from").alias("centre"), F.col("a").alias("node"))
        links = links.union(linked(crossing_cells(dealt, apart, cell_runs)))
    reached = distinct.select(*same, "node", "lender").join(connected_components(links), "node", "left").select(
        *same, "lender", F.coalesce("component", "node").alias("component")
    )
    # Stored, so that Spark may split a large component when it joins the two.
    firsts = stored(reached.groupBy("component").agg(F.min("lender").alias("lender")), "first-copies")
    first = reached.drop("lender").join(firsts, "component").select(*same, F.col("lender.key").alias("first"))
    return sets.select(key.alias("key"), "n_shingles", *same).join(first, same, "left").select(
        "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("key")).alias("first")
    )


def near_duplicates(docs: DataFrame, percent: int = 80, cell_runs: int = CELL_RUNS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shared runs are at least ``percent`` % of all runs of the
    two.  ``component_id`` is the smallest id that links reach, NULL if they reach no other; that
    document is kept.  A document without words is linked with nothing.  The texts of an id, and
    those without one, are documents of their own.  Repeated rows give repeated rows.
    """
    return _first_copies(docs, percent, cell_runs).select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("key").eqNullSafe(F.col("first")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without those that are linked to a kept one, with all their columns."""
    dropped = _first_copies(docs, percent, CELL_RUNS).filter(~F.col("key").eqNullSafe(F.col("first"))).select("key").distinct()
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("document"))
    return keyed.join(dropped, "key", "left_anti").select("document.*")
