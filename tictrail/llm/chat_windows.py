"""Conversations as training texts: windows within a budget of tokens, with the parts to learn marked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as START role TEXT text END.
START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: What follows the bracket in the control strings of common chat templates: <|...|>, <s>, [INST], <<SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
#: Tokens that the marks and the role of a turn take.
MARK_TOKENS = 4
#: Turn numbers that are formatted together; longer conversations are spread over several groups.
STRETCH = 256
#: Last turn numbers of a stretch, whose turns the next one can repeat.
OVERLAP = 16


def escape(text: Column) -> Column:
    """The text with one more backslash after the bracket of every control string."""
    return F.regexp_replace(text, F.lit(rf"([<\[]\\*){_CONTROL}"), F.lit(r"$1\\"))


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, F.lit(rf"([<\[]\\*)\\{_CONTROL}"), F.lit("$1"))


def estimated_tokens(text: Column) -> Column:
    """About the number of tokens of a byte-pair vocabulary: up to four letters, three digits or one sign each."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^\p{L}\p{N}\s]"))


def _grouped_turns(conversations: DataFrame, tokens: Callable[[Column], Column]) -> DataFrame:
    """(conv_id, stretch, is_long, turns): turns in order, among them those that a later stretch repeats."""
    rows = conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("at"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("stretch", F.floor(F.col("at") / STRETCH))
    turn = F.struct("at", "numbered", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"), (tokens(F.col("text")) + MARK_TOKENS).alias("tokens"))

    def placed(part: DataFrame, repeated: bool) -> DataFrame:
        is_long = F.lit(True) if repeated else F.col("stretch") != 0
        return part.select("conv_id", "stretch", is_long.alias("is_long"), F.lit(repeated).alias("repeated"), turn.alias("turn"))

    # Only conversations that go beyond the first stretch take part in the joins; most tables have few of them.
    later = rows.where("stretch != 0").select("conv_id", "stretch").distinct()
    tail = rows.where((F.pmod("at", F.lit(STRETCH)) >= STRETCH - OVERLAP) & (F.col("role") != "system"))
    tail = tail.withColumn("stretch", F.col("stretch") + 1).join(later, ["conv_id", "stretch"], "left_semi")
    system = rows.where("stretch = 0 AND role = 'system'").groupBy("conv_id").agg(F.min(F.struct("at", "numbered", "role", "text")).alias("s"))
    system = system.join(later, "conv_id").select("conv_id", "stretch", "s.*")
    marks = later.select("conv_id", F.lit(0).cast("long").alias("stretch"), F.lit(True).alias("is_long")).distinct()
    every = placed(rows, False).unionByName(placed(tail, True)).unionByName(placed(system, True))
    every = every.unionByName(marks, allowMissingColumns=True)
    turns = F.sort_array(F.collect_list(F.when(F.col("turn").isNotNull(), F.struct("turn.at", "turn.numbered", "turn.role", "turn.text", "turn.tokens", "repeated"))))
    grouped = every.groupBy("conv_id", "stretch").agg(turns.alias("turns"), F.bool_or("is_long").alias("is_long"))
    return grouped.where(F.exists("turns", lambda t: ~t["repeated"]))


def _with_windows(grouped: DataFrame, budget: int, history: int) -> DataFrame:
    """Adds `placed`: the turns with `begin`, the tokens before them, `window`, and `first`, the begin of that window.

    The sums of tokens before and after a turn tell whether it still fits its
    window; if not, it begins the next.  Repeated turns are in window -1.
    """
    system = F.filter("turns", lambda t: t["role"] == "system")
    reserved = F.coalesce(F.get(system, F.lit(0))["tokens"], F.lit(0)) + history
    grouped = grouped.withColumn("room", F.greatest(F.lit(budget) - reserved, F.lit(1)))

    def place(state: Column, t: Column) -> Column:
        room = F.when((state["window"] == 0) & (F.col("stretch") == 0), F.lit(budget)).otherwise(F.col("room"))
        begins = ~t["repeated"] & ((state["window"] < 0) | (state["total"] + t["tokens"] - state["first"] > room))
        window = F.when(begins, state["window"] + 1).otherwise(state["window"])
        first = F.when(begins, state["total"]).otherwise(state["first"])
        row = F.struct(t["role"].alias("role"), t["text"].alias("text"), state["total"].alias("begin"), window.alias("window"), first.alias("first"))
        return F.struct(
            (state["total"] + t["tokens"]).alias("total"), window.alias("window"), first.alias("first"), F.array_append(state["placed"], row).alias("placed")
        )

    empty = F.array().cast("array<struct<role:string,text:string,begin:int,window:int,first:int>>")
    start = F.struct(F.lit(0).alias("total"), F.lit(-1).alias("window"), F.lit(0).alias("first"), empty.alias("placed"))
    return grouped.select("conv_id", "stretch", "is_long", F.aggregate("turns", start, place, lambda s: s["placed"]).alias("placed"))


def _written(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")


def _spans(turns: Column, offset: Column) -> Column:
    """Where the texts of the assistant stand in the written turns, from `offset` on."""

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["role"]) + len(START + TEXT)
        end = begin + F.length(t["text"])
        span = F.struct(begin.alias("begin"), end.alias("end"))
        spans = F.when(t["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    start = F.struct(offset.alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    return F.aggregate(turns, start, add, lambda s: s["spans"])


def chat_windows(
    conversations: DataFrame, budget: int = 4096, history: int = 512, tokens: Callable[[Column], Column] = estimated_tokens
) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as texts of at most `budget` tokens, cut between turns.

    Returns conv_id, stretch, window (which order a conversation's texts), text,
    `repeated`, the number of code points at its beginning that repeat earlier
    turns, and `loss`, the spans [begin, end) of code points to learn.  Each text
    after the first repeats the conversation's first system turn and as many of
    the turns before it as fit in `history` tokens.  The loss covers the texts
    of the assistant, each in the one window where it is new.

    `tokens` maps a text to its number of tokens.  A turn that exceeds the budget
    is kept whole, in a window of its own.  Turns are ordered by number, role
    and text; those without a number count as number 0 and come first there.  Null
    roles and texts are empty, repeated rows are turns of their own, other
    columns are ignored, and an empty table gives no windows.
    """
    placed = _with_windows(_grouped_turns(conversations, tokens), budget, history)
    begins = F.array_distinct(F.transform(F.filter("placed", lambda t: t["window"] >= 0), lambda t: F.struct(t["window"].alias("number"), t["first"].alias("first"))))
    windows = placed.select("*", F.explode(begins).alias("w"))
    system = F.slice(F.filter("placed", lambda t: t["role"] == "system"), 1, 1)
    earlier = lambda t: t["window"] < F.col("w.number")
    recent = F.filter("placed", lambda t: earlier(t) & (t["role"] != "system") & (t["begin"] >= F.col("w.first") - history))
    windows = windows.select(
        "conv_id",
        "stretch",
        "is_long",
        F.col("w.number").alias("window"),
        _written(F.concat(F.filter(system, earlier), recent)).alias("before"),
        F.filter("placed", lambda t: t["window"] == F.col("w.number")).alias("new"),
    )
    repeated = F.length("before")
    text = F.concat("before", _written(F.col("new")))
    return windows.select("conv_id", "stretch", "window", "is_long", text.alias("text"), repeated.alias("repeated"), _spans(F.col("new"), repeated).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that `chat_windows` wrote, read from their texts alone.

    Returns conv_id, n_turns, `turns` (role, line feed, text, line feed for every
    turn), `learned` (all text under the loss, joined) and formatted_chars.
    """
    new = F.substring("text", F.col("repeated") + 1, F.length("text"))
    plain = F.replace(F.replace(F.replace(new, F.lit(START), F.lit("")), F.lit(TEXT), F.lit("\n")), F.lit(END), F.lit("\n"))
    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["begin"] + 1, s["end"] - s["begin"])))
    parts = windows.select(
        "conv_id",
        "stretch",
        "is_long",
        F.struct("stretch", "window", unescape(plain).alias("turns"), F.array_join(learned, "").alias("learned")).alias("part"),
        F.regexp_count(new, F.lit(r"<\|start\|>")).cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    joined = lambda name: F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda p: p[name]), "").alias(name)
    sums = [F.sum("n_turns").alias("n_turns"), joined("turns"), joined("learned"), F.sum("formatted_chars").alias("formatted_chars")]
    # Windows of one stretch are already together, so only long conversations are shuffled once more.
    short = parts.where("NOT is_long").groupBy("conv_id", "stretch").agg(*sums).drop("stretch")
    return short.unionByName(parts.where("is_long").groupBy("conv_id").agg(*sums))
