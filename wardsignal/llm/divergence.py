"""How far the sources of a language differ in the words they use, and by which words.

One ``CountVectorizer`` learns the vocabularies of all languages: terms carry their language, so a
term's document frequency is that within its language.  Its exact sparse document vectors are summed per
source, and pairs of sources are compared on these sums, a block of terms at a time.  Terms that a source
lacks are filled in there, so nothing grows with the number of terms times the number of sources but the
block at hand.

All figures are whole numbers: a source's share of a term, smoothed by ``SMOOTHING`` occurrences, is counted
in units of 1 / ``SCALE``, and shares ``p`` and ``q`` differ by ``⌊(p − q)² / (p + q)⌋``.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .words import text_slices

#: Per byte: letters in lower case, bytes of characters beyond ASCII as they are, a space for all that
#: stands between terms.
_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Documents of a language that hold a term, for it to be kept.
LEAST_DOCUMENTS = 10
SMOOTHING = 2
SCALE = 1_000_000_000
TOP_TERMS = 10
#: Numbers (terms times sources) that one task compares at once.
BLOCK_CELLS = 1 << 20
#: ``CountVectorizer`` keeps all terms that enough documents hold.
NO_LIMIT = 2**31 - 1


def terms_in_language(docs: DataFrame) -> DataFrame:
    """``lang, source, terms`` of every document: runs of ASCII letters and characters beyond ASCII with A-Z in
    lower case, each followed by a space and its language."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                part = batch.slice(start, stop - start)
                ends = [f" {quote(lang)}\n".encode() for lang in part["lang"].to_pylist()]
                texts = part["text"].cast(pa.binary()).to_pylist()
                found = [end.join([*text.translate(_BYTES).split(), b""]) for text, end in zip(texts, ends)]
                yield pa.RecordBatch.from_arrays([part["lang"], part["source"], pa.array(found, pa.binary()).cast(pa.string())], ["lang", "source", "terms"])

    lines = docs.select("lang", "source", "text").mapInArrow(marked, "lang string, source string, terms string")
    return lines.withColumn("terms", F.array_remove(F.split("terms", "\n"), ""))


def document_vectors(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The vocabulary as ``place, term`` and each document's ``lang, source, vector`` of term counts."""
    terms = terms_in_language(docs)
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=least_documents, vocabSize=NO_LIMIT).fit(terms)
    # Neither a term nor a quoted language holds a space.
    names = pa.table({"place": pa.array(range(len(model.vocabulary)), pa.int32()), "term": [t.split(" ", 1)[0] for t in model.vocabulary]})
    vocabulary = docs.sparkSession.createDataFrame(names, "place int, term string")
    return vocabulary, model.transform(terms).select("lang", "source", "vector")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in units of 1 / SCALE, rounded down, plus 1."""
    wide = lambda c, digits: c.cast(f"decimal({digits},0)")
    above = wide(F.lit(SCALE), 10) * wide(count + SMOOTHING, 19)
    return 1 + F.call_function("div", above, wide(F.greatest(total + SMOOTHING * terms, F.lit(1)), 19))


def _difference(p, q):
    return (p - q) * (p - q) // (p + q)


def _compare(cells: pd.DataFrame) -> pd.DataFrame:
    """Sums of differences of every two sources over a block of one language's terms.

    Rows without a ``place`` give each source's share of a term that it lacks."""
    absent = cells[cells["place"].isna()].sort_values("number")
    held = cells[cells["place"].notna()]
    places, column = np.unique(held["place"].to_numpy(dtype=np.int64), return_inverse=True)
    numbers = absent["number"].to_numpy()
    shares = np.repeat(absent["p"].to_numpy()[:, None], len(places), axis=1)
    shares[np.searchsorted(numbers, held["number"]), column] = held["p"]
    parts = [
        pd.DataFrame({"a": numbers[i], "b": numbers[i + 1 :], "value": _difference(shares[i], shares[i + 1 :]).sum(axis=1)})
        for i in range(len(numbers) - 1)
    ]
    out = pd.concat(parts) if parts else pd.DataFrame({"a": [], "b": [], "value": []})
    return out.assign(lang=cells["lang"].iloc[0])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occur together.

    Part ``pair``: every other source of the language and how far it differs, over all terms that at least
    ``least_documents`` documents of the language hold.  Part ``term``: the ``top_terms`` terms that the source
    uses more than its language does.  Ranks start at 1 with the largest value; ties go by item.

    NULL texts, languages and sources count as empty text.  Repeated rows count each time.  A language without
    kept terms has pairs of value 0.  Other columns play no part; an empty table gives no rows.
    """
    plain = lambda name: F.coalesce(name, F.lit("")).alias(name)
    docs = docs.select(*map(plain, ("lang", "source", "text")))
    groups = stored(docs.select("lang", "source").distinct(), "groups")
    if groups.isEmpty():
        return groups.select("lang", "source", *[F.lit(None).cast(t).alias(n) for n, t in
                                                 (("part", "string"), ("item", "string"), ("value", "long"), ("rank", "int"))])
    vocabulary, vectors = document_vectors(docs, least_documents)
    vocabulary = stored(vocabulary, "vocabulary")
    vector = F.unwrap_udt("vector")
    entry = F.explode(F.arrays_zip(vector["indices"].alias("place"), vector["values"].alias("n"))).alias("e")
    counts = vectors.select("lang", "source", entry).groupBy("lang", "source", "e.place")
    counts = stored(counts.agg(F.sum("e.n").cast("long").alias("n")), "term-counts")

    in_language = stored(counts.groupBy("lang", "place").agg(F.sum("n").alias("n_lang")), "language-counts")
    languages = in_language.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("place").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    known = groups.withColumn("number", number).join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    known = stored(known.fillna(0, ["total", "total_lang", "terms"]), "group-totals")
    p = share(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    shares = counts.join(known, ["lang", "source"]).select("lang", "source", "number", "place", "total_lang", "terms", p)

    most = known.agg(F.max("number")).first()[0]
    blocks = -(-vocabulary.count() * most // BLOCK_CELLS) or 1
    lacking = share(F.lit(0), F.col("total"), F.col("terms")).alias("p")
    absent = known.select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "number", F.lit(None).cast("int").alias("place"), lacking)
    cells = shares.select("lang", (F.col("place") % blocks).alias("block"), "number", "place", "p").unionByName(absent)
    compared = cells.groupBy("lang", "block").applyInPandas(_compare, "lang string, a int, b int, value long")
    both = F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("other")), F.struct(F.col("b").alias("number"), F.col("a").alias("other")))
    pairs = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", F.explode(both).alias("e"), "value")
    names = known.select("lang", "number", "source")
    pairs = pairs.select("lang", "e.*", "value").join(names, ["lang", "number"]).join(
        names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"]
    )

    q = share(F.col("n_lang"), F.col("total_lang"), F.col("terms"))
    above = shares.join(in_language, ["lang", "place"]).withColumn("q", q).filter("p > q")
    own = above.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).join(vocabulary, "place").withColumnRenamed("term", "item")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(*columns("pair")).unionByName(
        own.withColumn("rank", rank).filter(F.col("rank") <= top_terms).select(*columns("term"))
    )
