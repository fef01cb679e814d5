"""Overlaps between two vocabularies' tokens against a plain Python version."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardsignal.llm import alignment, packing
from wardsignal.llm.tokens import vocabulary


def plain_alignment(texts):
    a, b = vocabulary(), alignment.pieces()
    docs, counts = [], collections.Counter()
    for text in texts:
        ids = (a.plain_ids(f" {text}"), b.ids(text)) if text else ([], [])
        whole = [b"".join(v.token_bytes[i] for i in side) for v, side in zip((a, b), ids)]
        if text and set(whole) != {f" {text}".encode()}:
            ids = ([], [])
        spans = []
        for v, side in zip((a, b), ids):
            ends = np.cumsum([len(v.token_bytes[i]) for i in side], dtype=int).tolist()
            spans.append(list(zip(side, [0, *ends], ends)))
        links = [(i, j) for i, s, e in spans[0] for j, t, u in spans[1] if s < u and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, start = [], 0
        for end in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
            start = end
        counts.update(links)
        docs.append((len(ids[0]), len(ids[1]), len(groups), ";".join(groups), links))
    most = collections.Counter()
    for (i, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*sizes, groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links)) for *sizes, groups, links in docs]


@pytest.mark.parametrize("most", [alignment.COPIED_PAIRS, 0])
def test_equals_a_plain_version(spark, rows, monkeypatch, most):
    monkeypatch.setattr(alignment, "COPIED_PAIRS", most)
    texts = [r[1][:2000] if r[1] else r[1] for r in rows]
    texts += ["<|endoftext|> <s> </s>", "a ▁ b", "\x00 \x01", "tabs\t\t and   spaces  ", "naïve 漢字🙂", "<0x41>"]
    docs = spark.createDataFrame([(i % 90, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    aligned = alignment.stored(alignment.align_documents(docs), "aligned")
    got = alignment.count_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    want = [(i % 90, *r) for i, r in enumerate(plain_alignment(texts))]
    assert sorted(map(tuple, got)) == sorted(want)
    assert any(r[1] == 0 and texts[i] for i, r in enumerate(want))


def test_no_documents(spark, no_docs):
    aligned = alignment.stored(alignment.align_documents(no_docs), "aligned")
    assert alignment.count_links(aligned).collect() == []


def test_very_long_white_space_is_encoded_and_packed(spark):
    text = " " * 2_000_000 + "word"
    assert len(vocabulary().ids(text)) == 2_000_000
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit(" "), 2_000_000), F.lit("word")).alias("text"))
    assert packing.pack_documents(docs).agg(F.sum("length")).first()[0] == 2_000_001
