"""Secret scan with multipart credential linking.

Some strings give themselves away: an assignment to a name like ``password``, an access
identifier, a long hexadecimal run.  Others are weak evidence: a login name, a bare token of
mixed signs or an address says little alone, but parts of a credential that stand close together
complete each other.  So weak parts are joined by place, and reported only where a part of the
complementary kind lies within ``SCOPE`` characters.

The join goes by blocks of text of ``SCOPE`` characters.  A part lies in every block from its start
to its end, and a weak part looks at its own blocks and those next to them.  A block stands for
all its parts of a role by the first start and last end within it, so the join's size follows the
length of the parts, however many share a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters between parts of one credential, at most.
SCOPE = 300

#: Kind, role, whether it needs a complement, pattern, and the group and length that count.
KINDS = [
    ("assign", "secret", False,
     r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "identifier", False, r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", "secret", False, r"[0-9a-f]{16,}", 0, 16),
    ("login", "identifier", True,
     r"""\b(?i:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", 0, 8),
    ("bare", "secret", True,
     r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
    ("endpoint", "endpoint", True, r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.:@/_?&=%-]+", 0, 10),
]
#: Which other role makes a weak part of a role worth reporting.
COMPLEMENTS = {"secret": "identifier", "identifier": "secret", "endpoint": "secret"}


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Lengths of the text before each match, of the match and of its group, in order."""
    length = lambda parts: F.transform(parts, F.length)
    found = F.arrays_zip(
        length(F.split(text, pattern, -1)).alias("before"),
        length(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("whole"),
        length(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("part"),
    )
    return F.when(text.rlike(pattern), found)


def credential_parts(docs: DataFrame) -> DataFrame:
    """``document, kind, role, weak, nth, start, end`` of every match, weak ones included.

    ``document`` is the row's id with a hash of its text, so an id with several texts stays apart
    and repeated rows count once.  Offsets count code points; ``end`` is exclusive.
    """
    kinds = F.array(*[
        F.struct(F.lit(i).alias("nth"), F.lit(least).alias("least"), _matches(F.col("text"), pattern, group).alias("found"))
        for i, (_, _, _, pattern, group, least) in enumerate(KINDS)
    ])
    matches = (
        docs.select(document_key().alias("document"), F.coalesce("text", F.lit("")).alias("text"))
        .select("document", F.explode(F.filter(kinds, lambda k: k["found"].isNotNull())).alias("kind"))
        .select("document", "kind.nth", "kind.least", F.posexplode("kind.found").alias("at", "found"))
        .filter("found.whole is not null").distinct()
    )
    so_far = Window.partitionBy("document", "nth").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("found.before") + F.col("found.whole")).over(so_far)
    names, roles, weak = (F.array(*[F.lit(k[i]) for k in KINDS]) for i in range(3))
    return matches.withColumn("end", end).filter("found.part >= least").select(
        "document", F.get(names, "nth").alias("kind"), F.get(roles, "nth").alias("role"), F.get(weak, "nth").alias("weak"),
        "nth", (F.col("end") - F.col("found.whole")).alias("start"), "end",
    )


def document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.length("text").alias("n_chars"))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The parts to report: all strong ones, and weak ones near a part of the complementary role."""
    block = lambda place: F.floor(place / scope)
    placed = parts.withColumn("near_block", F.explode(F.sequence(block(F.col("start")), block(F.col("end")))))
    blocks = placed.groupBy(F.col("document").alias("in_document"), F.col("role").alias("near_role"), "near_block").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    wanted = F.create_map(*[F.lit(x) for pair in COMPLEMENTS.items() for x in pair])[F.col("role")]
    weak = parts.filter("weak").withColumn("wanted", wanted).withColumn(
        "look_in", F.explode(F.sequence(block(F.col("start")) - 1, block(F.col("end")) + 1))
    )
    near = (F.col("first_start") <= F.col("end") + scope) & (F.col("last_end") >= F.col("start") - scope)
    linked = weak.join(
        blocks,
        (F.col("document") == F.col("in_document")) & (F.col("wanted") == F.col("near_role"))
        & (F.col("look_in") == F.col("near_block")) & near, "left_semi",
    )
    return parts.filter("not weak").unionByName(linked.select(parts.columns).distinct())


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of ``(start, nth, end, kind)`` by
    start and then by the order of ``KINDS``; empty without any.  A NULL text is empty."""
    spans = link_parts(credential_parts(docs), scope).groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "nth", "end", "kind"))).alias("spans")
    )
    keyed = docs.select("doc_id", document_key().alias("document"))
    return keyed.join(spans, "document", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
