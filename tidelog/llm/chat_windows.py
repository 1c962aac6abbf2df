"""Conversations formatted as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens decide where windows begin: the turns that lie
inside one stretch of the token line form a window, and a turn that crosses into
the next stretch has one of its own.  Every window starts with the conversation's
system turn and repeats some turns before it.  The loss mask covers assistant
texts, each in one window only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import landed

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Openings of control strings, of this template and of other common ones; a backslash parts them inside texts.
_CONTROLS = r"<(?=\||/?s>|<?/?SYS>)|\[(?=/?INST\])"
#: Running sums are taken in blocks of this many turn numbers, so that a very long conversation spreads over tasks.
_BLOCK = 256


def escape(text: Column) -> Column:
    """Text in which no control string can be read; undone by :func:`unescape`."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROLS, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: one per four bytes, and four for the template."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(
    conversations: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    tokens: Callable[[Column], Column] | str = turn_tokens,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as windows; other columns are ignored.

    Turns are ordered by ``turn``, then role and text; repeated rows stay repeated
    turns, and null roles and texts are empty.  A null ``conv_id`` is a conversation
    like any other.  ``tokens`` gives a turn's size from its text, or names the
    column that holds it (null: estimated from the text).  A window exceeds
    ``window_tokens`` only if one turn does not fit beside the system turn; nothing
    is cut.  History takes up to ``history_tokens`` of the room that is left.  Returns ``conv_id``,
    ``first_turn`` (number of the window's first own turn), ``text``, ``turns``
    (number, start, end and whether repeated) and ``loss`` (number, start, end),
    with positions in code points of ``text`` and ends exclusive.
    """
    turns = landed(_placed(conversations, tokens), "turns")
    system = turns.where("is_system").select("conv", F.col("n_tokens").alias("system_tokens"), "role", "text", "number")
    own = turns.where("not is_system").join(system.select("conv", "system_tokens"), "conv", "left")
    beside = F.lit(window_tokens) - F.coalesce("system_tokens", F.lit(0))
    least = F.lit(max(window_tokens // 4, 1))
    # Beside a system turn that is too long for any window, turns still share windows, so that it is repeated less.
    room = F.greatest(beside - history_tokens, F.when(beside > 0, F.least(beside, least)).otherwise(least))
    own = own.withColumn("low", F.floor(F.col("before") / room)).withColumn(
        "high", F.floor((F.col("before") + F.col("n_tokens") - 1) / room)
    )
    key = ["conv", "low", "high"]
    own = landed(own.select(*key, "number", "role", "text", "before", "n_tokens", beside.alias("beside")), "own-turns")
    left = F.first("beside") - F.sum("n_tokens")
    windows = own.groupBy(*key).agg(F.min("before").alias("begins"), F.least(F.lit(history_tokens), left).alias("left"))
    reach = max(history_tokens, 1)
    earlier = own.select(
        "conv", "number", "role", "text", "before", F.explode(F.array(*(F.floor(F.col("before") / reach) + k for k in (0, 1)))).alias("near")
    )
    gap = F.col("begins") - F.col("before")
    history = windows.withColumn("near", F.floor(F.col("begins") / reach)).join(earlier, ["conv", "near"]).where((gap > 0) & (gap <= F.col("left")))
    columns = [*key, "number", "role", "text"]
    members = (
        own.select(*columns, F.lit(False).alias("repeated"))
        .union(history.select(*columns, F.lit(True)))
        .union(windows.join(system, "conv").select(*columns, F.col("begins") > 0))
    )
    return _written(members, key)


def _placed(conversations: DataFrame, tokens: Callable[[Column], Column] | str) -> DataFrame:
    """Turns with their number in the conversation and the tokens before them, the system turn's left out."""
    estimate = turn_tokens if isinstance(tokens, str) else tokens
    text = F.coalesce("text", F.lit(""))
    size = F.coalesce(F.col(tokens), estimate(text)) if isinstance(tokens, str) else estimate(text)
    turns = conversations.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.floor(F.col("turn") / _BLOCK), F.lit(-(2**40))).alias("block"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        size.cast("long").alias("n_tokens"),
    )
    inside = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(inside)).withColumn(
        "running", F.sum("n_tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    )
    blocks = turns.groupBy("conv", "block").agg(
        F.count("*").alias("size"), F.sum("n_tokens").alias("sum"), F.min_by(F.struct("role", "n_tokens"), "place").alias("head")
    )
    ahead = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "conv",
        "block",
        F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("turns_ahead"),
        F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("tokens_ahead"),
        F.sum("size").over(every).alias("total"),
        F.first("head").over(every).alias("head"),
    )
    # A conversation that is nothing but a system turn is formatted as an ordinary one.
    has_system = (F.col("head.role") == "system") & (F.col("total") > 1)
    number = F.col("turns_ahead") + F.col("place")
    before = F.col("tokens_ahead") + F.coalesce("running", F.lit(0)) - F.when(has_system, F.col("head.n_tokens")).otherwise(0)
    return turns.join(blocks, ["conv", "block"]).select(
        "conv", number.alias("number"), "role", "text", "n_tokens", before.alias("before"), (has_system & (number == 1)).alias("is_system")
    )


def _written(members: DataFrame, key: list[str]) -> DataFrame:
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE))
    body = escape(F.col("text"))
    parts = members.select(*key, "number", "repeated", "role", head.alias("head"), body.alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    ahead = Window.partitionBy(*key).orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("start", F.coalesce(F.sum(size).over(ahead), F.lit(0))).withColumn("end", F.col("start") + size)
    turn = F.struct("number", "start", "end", "repeated", F.concat("head", "body", F.lit(END)).alias("written"), "role", F.length("head").alias("skip"))
    windows = parts.groupBy(*key).agg(F.array_sort(F.collect_list(turn)).alias("all"))
    masked = F.filter("all", lambda t: (t["role"] == "assistant") & ~t["repeated"])
    return windows.select(
        "conv.conv_id",
        F.array_min(F.transform(F.filter("all", lambda t: ~t["repeated"]), lambda t: t["number"])).alias("first_turn"),
        F.array_join(F.transform("all", lambda t: t["written"]), "").alias("text"),
        F.transform("all", lambda t: F.struct(t["number"].alias("number"), t["start"].alias("start"), t["end"].alias("end"), t["repeated"].alias("repeated"))).alias("turns"),
        F.transform(
            masked,
            lambda t: F.struct(
                t["number"].alias("number"), (t["start"] + t["skip"]).alias("start"), (t["end"] - len(END)).alias("end")
            ),
        ).alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """The conversations' turns read back from formatted windows: ``conv_id``, ``number``, ``role``, ``text``, ``loss_text``.

    Each turn is read where it is not repeated; ``loss_text`` is what the loss
    mask covers there, null if nothing.
    """

    def cut(span: Column) -> Column:
        return F.substring(F.col("text"), span["start"].cast("int") + 1, (span["end"] - span["start"]).cast("int"))

    turns = windows.select("conv_id", "text", "loss", F.explode(F.filter("turns", lambda t: ~t["repeated"])).alias("turn"))
    written = turns.select(
        "conv_id",
        F.col("turn.number").alias("number"),
        cut(F.col("turn")).alias("written"),
        F.transform(F.filter("loss", lambda m: m["number"] == F.col("turn.number")), cut).alias("masked"),
    )
    inner = F.substring_index("written", END, 1)
    return written.select(
        "conv_id",
        "number",
        unescape(F.substring_index(F.substring_index(inner, MIDDLE, 1), START, -1)).alias("role"),
        unescape(F.substring_index(inner, MIDDLE, -1)).alias("text"),
        unescape(F.get("masked", F.lit(0))).alias("loss_text"),
    )


def window_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back: per conversation its turns, loss text and formatted size."""
    windows = landed(format_windows(conversations), "windows")
    size = windows.groupBy(F.struct("conv_id").alias("conv")).agg(F.sum(F.length("text")).alias("formatted_chars"))
    turns = read_turns(windows).groupBy(F.struct("conv_id").alias("conv")).agg(
        F.array_sort(F.collect_list(F.struct("number", "role", "text", "loss_text"))).alias("turns")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: F.coalesce(t["loss_text"], F.lit(""))), "")
    return turns.join(size, "conv").select(
        "conv.conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
