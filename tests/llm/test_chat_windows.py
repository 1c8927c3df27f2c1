"""Formatted conversations read back whole, on made-up chat turns."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tictrail.llm.chat_windows import END, START, TEXT, chat_windows, escape, read_back, unescape

COLUMNS = "conv_id long, turn long, role string, text string, stretch string, window int"
#: Pieces of made-up turns that try to break the template.
PIECES = ["<|end|>", "<\\|end|>", "</s>", "<\\\\/s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "\\", "|", "s>", " word", "\n", "\U0001f600", "é", "$1"]


def made_up(r, sizes):
    rows = []
    for conv, n in enumerate(sizes):
        for turn in range(n):
            role = "system" if turn == 0 and conv % 2 else r.choice(["user", "assistant", "tool"])
            rows.append((conv, turn, role, "".join(r.choices(PIECES, k=r.randrange(0, 30))), "x", 1))
    rows += [(90, None, None, None, None, None), (90, 0, "user", "hi", None, None), (90, 0, "user", "hi", None, None)]
    return rows + [(91, 0, "assistant", "long word " * 50_000, None, None), (None, 1, "assistant", "no id", None, None)]


def test_escape_is_reversible_and_leaves_no_control_string(spark):
    r = random.Random(1)
    df = spark.createDataFrame([("".join(r.choices(PIECES, k=12)),) for _ in range(500)], "t string")
    rows = df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(x.t == x.u for x in rows)
    assert not any(c in x.e for x in rows for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>"))


def test_conversations_are_read_back_whole(spark):
    rows = made_up(random.Random(2), [1, 2, 7, 40, 255, 256, 257, 700])
    df = spark.createDataFrame(rows, COLUMNS)
    want = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda x: (x[0] or -1, x[1] or 0, x[1] is not None, x[2] or "", x[3] or "")):
        want[conv].append((role or "", text or ""))
    for budget, history in ((4096, 512), (120, 30), (1, 0)):
        got = {x.conv_id: x for x in read_back(chat_windows(df, budget, history)).collect()}
        assert got.keys() == want.keys()
        for conv, turns in want.items():
            assert (got[conv].n_turns, got[conv].turns) == (len(turns), "".join(f"{a}\n{b}\n" for a, b in turns))
            assert got[conv].learned == "".join(b for a, b in turns if a == "assistant")
    assert read_back(chat_windows(df.limit(0))).count() == 0


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(1, 600)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ten = lambda text: F.lit(6)  # with its marks, each turn counts as ten tokens
    windows = chat_windows(df, 100, 30, ten).orderBy("stretch", "window").collect()
    turns = [[p.removeprefix(START).split(TEXT)[1] for p in w.text.split(END)[:-1]] for w in windows]
    assert all(len(t) <= 10 and t[0] == "be brief" for t in turns)
    assert turns[0][1:] == [f"turn {i}" for i in range(1, 10)]
    assert turns[1] == ["be brief", *[f"turn {i}" for i in range(7, 16)]]
    assert windows[1].text[windows[1].repeated :].startswith(f"{START}assistant{TEXT}turn 10{END}")
    learned = [w.text[s.begin : s.end] for w in windows for s in w.loss]
    assert learned == [f"turn {i}" for i in range(2, 600, 2)]
    later = next(t for w, t in zip(windows, turns) if w.stretch == 1)
    assert later[:4] == ["be brief", "turn 253", "turn 254", "turn 255"]
