r"""Conversations as training windows: one text per window and the spans to learn from.

Running sums of turn tokens cut a conversation into windows between turns.  A window starts with
the conversation's opening system turn and a limited stretch of the turns before it, so that the
model sees what was said; both are masked there.  Every assistant text is learned exactly once.

A turn is written as ``<turn ROLE>``, a line break, the text, a line break and ``</turn>``.  Where a
text itself holds ``<turn`` or ``</turn``, a backslash goes before it and before any backslashes that
lead up to it, and reading takes one away again.  So no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import ordered_cumsum
from .tables import stored

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512
#: Tokens that a turn's marks take.
MARK_TOKENS = 8

#: About one match per token: single CJK characters, pieces of words and numbers, signs.
TOKEN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]|\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]{1,2}|\n+"

_CONTROL = r"(?<!\\)(\\*+</?turn)"
_ESCAPED = r"(?<!\\)\\(\\*+</?turn)"
_END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def format_conversations(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
                         tokens: str | None = None) -> DataFrame:
    """``conv_id, window, n_repeated, text, loss`` from rows of ``conv_id, turn, role, text``.

    ``window`` is the running token count where the window's own turns begin and orders a conversation's
    windows.  The first ``n_repeated`` turns of ``text`` stood in earlier windows.  ``loss`` lists the start and
    end (code points, end exclusive) of the assistant texts to learn.  A window's own turns take up to
    ``window_tokens``, repeated turns besides the system turn up to ``history_tokens``; a longer turn stands in a
    window of its own, whole.  Tokens are estimated unless the column ``tokens`` holds their number.

    NULL texts and roles count as empty, NULL ids form one conversation, NULL turns come first, and repeated
    rows stay.  Other columns are dropped.  An empty table gives no windows.
    """
    size = F.col(tokens) if tokens else F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("role", "text").alias("tie"), (F.coalesce(size, F.lit(0)) + MARK_TOKENS).cast("long").alias("tokens"),
    )
    summed = ordered_cumsum(rows, ["conv_id"], ["turn", "tie"], ["tokens"])
    begins = F.col("cum_tokens") - F.col("tokens")
    half = window_tokens // 2
    # Turns that begin in one half window share a window; one longer than half a window ends its cell and stands apart.
    placed = stored(summed.select(
        "conv_id", "role", "text", begins.alias("begins"), F.col("cum_tokens").alias("ends"),
        F.floor(begins / half).alias("cell"), (F.col("tokens") > half).alias("long"),
    ), "turns")
    key = ["conv_id", "cell", "long"]
    own = Window.partitionBy(*key)
    known = placed.withColumn("window", F.min("begins").over(own)).withColumn("next", F.max("ends").over(own))
    opening = (F.col("begins") == 0) & (F.col("role") == "system")
    carried = (F.col("next") - F.col("begins") <= history_tokens) & ~opening
    places = F.array_compact(F.array(
        F.struct(F.col("window"), F.lit(False).alias("repeated")),
        F.when(carried, F.struct(F.col("next").alias("window"), F.lit(True).alias("repeated"))),
    ))
    shown = known.select("conv_id", "begins", "role", "text", F.explode(places).alias("place")).select(
        "conv_id", "place.*", "begins", "role", "text"
    )
    later = placed.groupBy(*key).agg(F.min("begins").alias("window")).filter("window > 0").select("conv_id", "window")
    system = placed.filter(opening).select(F.col("conv_id").alias("of"), "begins", "role", "text")
    retained = later.join(system, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "window", F.lit(True).alias("repeated"), "begins", "role", "text"
    )

    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    body = escaped(F.col("text"))
    marked = shown.unionByName(retained).select(
        "conv_id", "window", "begins", "repeated", (~F.col("repeated") & (F.col("role") == "assistant")).alias("learned"),
        F.length(head).alias("head"), F.concat(head, body, F.lit(_END)).alias("text"),
    )
    part = F.struct("begins", "repeated", "learned", "head", "text")
    windows = marked.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    # The last window's turns are carried on to no window: what holds repeated turns only is none.
    windows = windows.filter(F.exists("parts", lambda p: ~p["repeated"]))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def walk(done: Column, p: Column) -> Column:
        after = done["at"] + F.length(p["text"])
        span = F.struct((done["at"] + p["head"]).alias("start"), (after - len(_END)).alias("end"))
        return F.struct(after.alias("at"), F.when(p["learned"], F.array_append(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return windows.select(
        "conv_id", "window", F.size(F.filter("parts", lambda p: p["repeated"])).alias("n_repeated"),
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
        F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("loss")), walk, lambda done: done["loss"]).alias("loss"),
    )


def own_turns(text: Column, n_repeated: Column) -> Column:
    """The ``role`` and ``text`` of a window's turns, as they were before formatting, without repeated ones."""
    written = F.split(text, _END, -1)
    written = F.slice(written, n_repeated + 1, F.size(written) - 1 - n_repeated)
    role_ends = lambda t: F.locate(">\n", t)
    return F.transform(written, lambda t: F.struct(
        F.url_decode(t.substr(F.lit(7), role_ends(t) - 7)).alias("role"),
        unescaped(t.substr(role_ends(t) + 2, F.length(t))).alias("text"),
    ))


def learned_texts(text: Column, loss: Column) -> Column:
    """The texts under a window's loss spans, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(text.substr(s["start"] + 1, s["end"] - s["start"])))
