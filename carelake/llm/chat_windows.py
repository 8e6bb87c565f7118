"""Chat conversations as training windows of bounded length.

Each turn is written as `<|im_start|>role`, a line break, the text and `<|im_end|>`.
A conversation over the token budget is cut between turns into several windows.
Prefix sums of the turns' tokens choose the cuts and how much of the turns before a
cut comes again as history; the system turn comes again in every window.  The loss
mask covers each assistant text once: where it comes again, it is context only.

The line of all tokens of a conversation is divided into steps of equal length.  Turns
that start in one step share a window, but for a last turn that would overfill it and
gets its own.  So a turn's window follows from its place on the line, and a long
conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import written

START, END = "<|im_start|>", "<|im_end|>"

# Tokens of a turn besides its role and text: two marks and two line breaks.
TURN_MARKS = 4

# Turn numbers that are put in order together.
TURN_BLOCK = 1000


def escape(text: Column) -> Column:
    """Text without control strings: `<|` gets a backslash inside, `<\\|` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: as `escape`, with line breaks written `<n>`."""
    return F.replace(F.regexp_replace(role, r"<(\\*)(\||n>)", r"<\\$1$2"), F.lit("\n"), F.lit("<n>"))


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<n>"), F.lit("\n")), r"<\\(\\*)(\||n>)", "<$1$2")


def _placed(turns: DataFrame, budget: int, history: int, tokens: str | None) -> DataFrame:
    """Turns with their number `at` (from 1), their `start` on the line of tokens behind
    the system turn, and their `window`.  Sums over blocks of turn numbers come first,
    so no task has to order a whole conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    given = F.col(f"`{tokens}`").cast("long") if tokens else F.lit(None).cast("long")
    block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    within = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), given.alias("given"))
        .withColumn("block", F.floor(F.col("turn") / TURN_BLOCK))
        .withColumn("tokens", F.coalesce("given", F.octet_length(escape(F.col("text")))) + F.octet_length(escape_role(F.col("role"))) + TURN_MARKS)
        .withColumn("nth", F.row_number().over(block))
        .withColumn("upto", F.sum("tokens").over(block.rowsBetween(Window.unboundedPreceding, 0))))
    leads = F.max(F.when((F.col("nth") == 1) & (F.col("role") == "system"), F.col("tokens")))
    blocks = Window.partitionBy("conv_id").orderBy("block")
    before, whole = blocks.rowsBetween(Window.unboundedPreceding, -1), blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = (
        within.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum("tokens").alias("size"), leads.alias("leads"))
        .select(
            F.col("conv_id").alias("conv"), F.col("block").alias("part"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size_before"),
            F.sum("size").over(whole).alias("total"), F.coalesce(F.first("leads").over(whole), F.lit(0)).alias("always")))
    room = F.greatest(F.lit(budget - history) - F.col("always"), F.lit(1))
    start = F.greatest(F.col("size_before") + F.col("upto") - F.col("tokens") - F.col("always"), F.lit(0))
    placed = (
        within.join(sums, F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("block").eqNullSafe(F.col("part")))
        .withColumn("at", F.col("n_before") + F.col("nth"))
        .withColumn("system", (F.col("at") == 1) & (F.col("always") > 0))
        .withColumn("start", start).withColumn("room", room)
        .withColumn("step", F.greatest(F.floor(F.col("room") * 3 / 4), F.lit(1)))
        .withColumn("cell", F.floor(F.col("start") / F.col("step"))))
    alone = ~F.col("system") & (F.col("start") + F.col("tokens") > F.col("cell") * F.col("step") + F.col("room"))
    reach = F.when(F.col("system"), F.col("total")).otherwise(F.col("start") + history)
    return placed.select(
        "conv_id", "at", "system", "start", "cell", (2 * F.col("cell") + alone.cast("long")).alias("window"),
        F.floor(reach / F.col("step")).alias("last_cell"), escape_role(F.col("role")).alias("role"), escape(F.col("text")).alias("text"),
        (F.col("role") == "assistant").alias("target"))


def _loss_spans(turns: Column) -> Column:
    """Start (from 0) and length of each text under the loss mask."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        size = F.length(turn["text"])
        start = done["at"] + len(START) + F.length(turn["role"]) + 1
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct(
            (start + size + len(END) + 1).alias("at"),
            F.when(turn["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, empty, step, lambda done: done["spans"])


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens: str | None = None) -> DataFrame:
    """Training windows of all conversations.

    `turns` has `conv_id`, `turn`, `role` and `text`.  `tokens` names a column with the
    token count of each text as `escape` writes it; without it, or where it is null, each
    byte counts as a token, which no byte-level tokenizer exceeds.  Returns `conv_id`,
    `window` (rising, with gaps), `n_repeated` (turns at its head that came before),
    `formatted`, and `loss_spans` (start and length in characters of `formatted`).  A
    window has at most `budget` tokens, of which up to `history` are repeated turns
    besides the system turn; a turn or system turn that is longer by itself stays whole.

    Rows go by `turn`, equal ones by role and text; repeated rows are turns of their
    own.  A null role or text is empty; a null `conv_id` is a conversation; no rows
    give no windows.  A very long text stays whole in a window of its own.  No task
    holds more than a window or the turns of one block of turn numbers."""
    placed = written(_placed(turns, budget, history, tokens), "turns")
    opened = placed.groupBy(F.col("conv_id").alias("conv"), F.col("window").alias("opened")).agg(
        F.min("cell").alias("in_cell"), F.min("at").alias("first"), F.min_by("start", "at").alias("base"))
    own = F.col("window") == F.col("opened")
    again = (F.col("at") < F.col("first")) & (F.col("system") | (F.col("base") - F.col("start") <= history))
    members = placed.withColumn("reached", F.explode(F.sequence("cell", F.greatest("cell", "last_cell")))).join(
        opened, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("reached") == F.col("in_cell")) & (own | again))
    turn = F.struct("at", "role", "text", (own & F.col("target")).alias("loss"))
    windows = members.groupBy("conv_id", F.col("opened").alias("window")).agg(
        F.count_if(~own).cast("int").alias("n_repeated"), F.array_sort(F.collect_list(turn)).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(f"{END}\n")))
    return windows.select(
        "conv_id", "window", "n_repeated", F.array_join(rendered, "").alias("formatted"), _loss_spans(F.col("turns")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn in a formatted window."""

    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, "\n", 1)
        size = F.length(marked) - F.length(role) - len(f"\n{END}\n")
        return F.struct(unescape_role(role).alias("role"), unescape(F.substring(marked, F.length(role) + 2, size)).alias("text"))

    marked = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))), turn)


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back: `n_turns` and a
    digest of all turns (repeated ones once), and length and digest of the text
    under the loss mask, and `formatted_chars` over all windows."""
    turns = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.size(F.split("formatted", START.replace("|", r"\|"))))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    read = windows.select("conv_id", "window", F.length("formatted").alias("size"), turns.alias("turns"), F.array_join(learned, "").alias("learned"))
    parts = read.select("conv_id", F.struct(
        "window", "size", F.size("turns").alias("n"), "learned",
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said")).alias("part"))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("part.n").alias("n_turns"), F.sum("part.size").alias("formatted_chars"))
    said, learned = (F.array_join(F.col(f"parts.{c}"), "") for c in ("said", "learned"))
    return joined.select(
        "conv_id", "n_turns", F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
