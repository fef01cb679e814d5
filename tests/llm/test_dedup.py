"""Exact copies, near copies and repeated passages against brute force on small rows."""

import hashlib
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardsignal.llm import exact_dedup, near_dedup, passage_dedup
from wardsignal.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies_share_the_smallest_id(docs, rows):
    text = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows}
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, block_chars=50).collect()}
    assert got.keys() == text.keys()
    for i, t in text.items():
        same = [j for j in text if text[j] == t]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_blocks_with_one_hash_get_different_names(docs):
    clashing = exact_dedup.name_documents(docs, 40, meet_by=lambda block: F.length(block).cast("long") % 3)
    plain = exact_dedup.name_documents(docs, 40)
    groups = lambda df: sorted(sorted(r[0]) for r in df.groupBy("level", "name").agg(F.collect_list("doc_id")).select(F.col("collect_list(doc_id)")).collect())
    assert groups(clashing) == groups(plain)


def test_only_first_copies_stay_and_repeated_rows_stay_once(docs):
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == exact_dedup.exact_duplicates(docs).filter("kept").count()


def components(rows, percent):
    sets = {}
    for r in rows:
        w = [x.translate(LOWER) for x in split(r[1])]
        sets[r[0]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("cell_runs", [2_000_000, 700])
def test_near_copies_match_all_pairs(docs, rows, cell_runs):
    got = near_dedup.near_duplicates(docs, 85, cell_runs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components(rows, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_a_large_group_of_similar_texts_is_sent_once(spark):
    stars = spark.range(1000).select(F.lit(0).cast("long").alias("centre"), F.col("id").alias("node"), F.lit(50).alias("n_shingles"))
    dealt = near_dedup.deal_cells(stars, 5000)
    assert near_dedup.home_cells(dealt).count() == 1000 + 9
    none, one = (spark.range(5, 5 + n).select(F.lit(0).cast("long").alias("centre"), F.col("id").alias("node")) for n in (0, 1))
    assert near_dedup.crossing_cells(dealt, none, 5000).count() == 0
    assert near_dedup.crossing_cells(dealt, one, 5000).count() == 1000 + 9


def test_near_copies_leave_one_document(docs, rows):
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, root) in components(rows, 80).items() if i == root}


def test_near_copies_are_told_apart_by_id_and_text(spark):
    text = lambda name, last="": " ".join(f"{name}{i}" for i in range(60)) + last
    rows = [(3, text("a")), (5, text("b")), (5, text("a", " z")), (None, text("a", " y")), (None, text("c")),
            (None, text("d")), (None, text("d", " x")), (None, None), (7, text("e")), (7, text("e", " w"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in near_dedup.drop_near_duplicates(df).collect()}
    one_of = lambda *pair: len(kept & set(pair)) == 1
    assert one_of(rows[5], rows[6]) and one_of(rows[8], rows[9])
    assert kept - {*rows[5:7], *rows[8:]} == {rows[0], rows[1], rows[4], rows[7]}


def test_a_densified_bin_agrees_as_often_as_the_sets():
    rng = np.random.default_rng(2)
    shared, own = rng.integers(0, 2**63, (2, 400, 12), dtype=np.uint64)
    rate = []
    for s, o in zip(shared, own):
        one, other = np.unique(np.r_[s[:8], o[:2]]), np.unique(np.r_[s[:8], o[2:4]])
        a, b = near_dedup.densified(np.array([near_dedup.signature_bins(one), near_dedup.signature_bins(other)]))
        rate.append((a == b).mean())
    assert abs(np.mean(rate) - 8 / 12) < 0.03


def test_long_chains_are_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 900L, 800L"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 900: 800, 800: 800}


def test_repeated_passages_match_all_windows(docs, rows):
    got = {r["doc_id"]: r for r in passage_dedup.remove_repeated_passages(docs).collect()}
    seen = {}
    for i, text in sorted((r[0], r[1]) for r in rows):
        w = split(text)
        stays = [True] * len(w)
        for k in range(len(w) - 12):
            if seen.setdefault(tuple(w[k : k + 13]), i) < i:
                stays[k : k + 13] = [False] * 13
        kept = [x for x, s in zip(w, stays) if s]
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(w), len(w) - len(kept), " ".join(kept))
        for p in got[i]["phrases"]:
            source = split(next(r[1] for r in rows if r[0] == p["source"]))
            first = w[p["start"] : p["start"] + 13]
            assert p["source"] < i and any(source[k : k + 13] == first for k in range(len(source)))


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0
    assert passage_dedup.remove_repeated_passages(no_docs).count() == 0
