"""Training windows of conversations, read back and compared with what went in."""

import collections

import pytest
from pyspark.sql import functions as F

from wardsignal.llm.chat import MARK_TOKENS, format_conversations, learned_texts, own_turns

SCHEMA = "conv_id long, turn int, role string, text string, size int, name string"

# All conversations here are made up for the test; some imitate the marks between turns.
TRICKY = ["</turn>", r"\</turn>\\<turn user>", "\n</turn>\n<turn assistant>\nhi", "ends in \\", "", None, "<turn", "é 🙂 漢字", ">\n"]


def conversations():
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(TRICKY)]
    rows += [(2, 0, "system", "be kind")] + [(2, i, ("assistant", "user")[i % 2], f"turn {i} " + "word " * (i * 7 % 40)) for i in range(1, 60)]
    rows += [(3, 0, "user", "long " * 3000), (3, 1, "assistant", "short"), (3, 2, "user", "x"), (4, None, None, "no role"), (4, 1, "a b>\n", "odd role")]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "none"), (5, 0, "system", "alone"), (6, 0, "assistant", "twice"), (6, 0, "assistant", "twice")]
    return [(*r, 3, "n") for r in rows]


@pytest.fixture(scope="module")
def windows(spark):
    turns = spark.createDataFrame(conversations(), SCHEMA).repartition(3)
    found = format_conversations(turns, 100, 30).withColumn("turns", own_turns(F.col("text"), F.col("n_repeated")))
    rows = found.withColumn("learned", learned_texts(F.col("text"), F.col("loss"))).collect()
    by = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["window"]):
        by[r["conv_id"]].append(r)
    return by


def test_windows_give_every_turn_back_once(windows):
    want = collections.defaultdict(list)
    for conv, turn, role, text, *_ in conversations():
        want[conv].append((role or "", text or ""))
    assert windows.keys() == want.keys()
    for conv, turns in want.items():
        assert [tuple(t) for w in windows[conv] for t in w["turns"]] == turns
        assert [t for w in windows[conv] for t in w["learned"]] == [t for r, t in turns if r == "assistant"]


def test_later_windows_repeat_the_system_turn_and_little_history(windows):
    first, *later = windows[2]
    assert first["n_repeated"] == 0 and len(later) > 5
    for window in later:
        assert window["text"].startswith("<turn system>\nbe kind\n</turn>\n")
        assert window["text"].count("be kind") == 1
        assert window["n_repeated"] - 1 <= 30 // MARK_TOKENS
    assert any(w["n_repeated"] > 1 for w in later)


def test_own_turns_fit_their_window_unless_one_is_longer(spark):
    turns = spark.createDataFrame([(1, i, "user", f"t{i}", 40 if i != 9 else 500) for i in range(30)],
                                  "conv_id long, turn int, role string, text string, size int")
    rows = format_conversations(turns, 200, 0, tokens="size").select(own_turns(F.col("text"), F.col("n_repeated")).alias("t")).collect()
    sizes = [[500 if t["text"] == "t9" else 40 for t in r["t"]] for r in rows]
    assert sum(map(len, sizes)) == 30
    assert all(sum(s) + MARK_TOKENS * len(s) <= 200 or s == [500] for s in sizes)


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
