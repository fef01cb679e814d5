"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed size.  Sorting the distinct blocks gives each an
integer name; then adjacent names pair up, the distinct pairs are sorted into new names,
and so on until one name is left per document.  Equal names mean equal texts: every name
stands for one content that was compared as a whole, so no two texts can share one.

Block contents are shuffled once, grouped by a 64-bit hash that merely decides which
contents meet.  Where one hash holds several contents, each gets a name of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import WHITE_SPACE

#: Characters in a block.  Longer blocks need fewer rounds of naming.
BLOCK_CHARS = 8192


def normalised(text: str | Column) -> Column:
    """The text with every run of white space read as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def name_documents(docs: DataFrame, block_chars: int = BLOCK_CHARS, meet_by: Callable = F.xxhash64) -> DataFrame:
    """``doc_id, text_sha256, level, name``: equal ``(level, name)`` exactly for equal texts.

    ``level`` is the number of pairing rounds that the text's length needs.  Rows that repeat
    an id with an equal text count once; an id with several texts has a row for each.
    ``meet_by`` hashes a block.
    """
    text = docs.select("doc_id", normalised("text").alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), 0)
    pieces = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(pieces)
    blocks = (
        text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), pieces.alias("pieces"))
        .select("doc_id", "text_sha256", F.size("pieces").alias("of"), F.posexplode("pieces").alias("at", "block"))
        .withColumn("hash", meet_by("block"))
    )

    contents = blocks.groupBy("hash").agg(F.sort_array(F.collect_set("block")).alias("contents"))
    names = stored(
        contents.sortWithinPartitions("hash")
        .select("hash", (F.size("contents") > 1).alias("shared"), F.explode("contents").alias("block"))
        .select("hash", F.monotonically_increasing_id().alias("name"), F.when(F.col("shared"), F.col("block")).alias("block")),
        "block-names",
    )
    place = ["doc_id", "text_sha256", "of", "at"]
    named = blocks.select(*place, "hash").join(names.filter("block is null").select("hash", "name"), "hash")
    told_apart = names.filter("block is not null")
    if not told_apart.isEmpty():
        named = named.unionByName(blocks.join(told_apart, ["hash", "block"]).select("hash", *place, "name"))
    level = stored(named.select(*place, "name"), "named-blocks")

    done, rounds = [], 0
    most = level.agg(F.max("of")).first()[0] or 1
    while True:
        done.append(level.filter("of = 1").select("doc_id", "text_sha256", F.lit(rounds).alias("level"), "name").distinct())
        if most == 1:
            break
        side = lambda k: F.max(F.when(F.col("at") % 2 == k, F.col("name")))
        pairs = (
            level.filter("of > 1")
            .groupBy("doc_id", "text_sha256", F.ceil(F.col("of") / 2).cast("int").alias("of"), F.floor(F.col("at") / 2).cast("int").alias("at"))
            .agg(side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        )
        pair_names = (
            pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
            .withColumn("name", F.monotonically_increasing_id())
        )
        rounds, most = rounds + 1, (most + 1) // 2
        level = stored(pairs.join(pair_names, ["left", "right"]).select(*place, "name"), f"named-pairs-{rounds}")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with equal normalised texts (NULL is empty) form a group; the smallest
    ``doc_id`` stays.  A NULL id stays only in a group without any other.
    """
    named = name_documents(docs, block_chars)
    groups = named.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Stored, so that Spark may split the documents of a large group when it joins the two.
    return named.join(stored(groups, "equal-texts"), ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that stay, with all their columns; a repeated row stays once."""
    stay = exact_duplicates(docs, block_chars).filter("kept").select(
        F.struct("doc_id", "text_sha256").alias("document_key")
    )
    keyed = docs.select(
        F.struct("doc_id", F.sha2(normalised("text"), 256).alias("text_sha256")).alias("document_key"),
        F.struct("*").alias("document"),
    )
    return keyed.join(stay, "document_key", "left_semi").dropDuplicates(["document_key"]).select("document.*")
