"""Chat formatting in windows of a token budget.

A conversation that exceeds a model's context is cut into windows of whole turns. Prefix sums of
the turns' tokens choose the cuts: a window closes before the turn that would exceed the budget.
Every window begins with the conversation's system turn, then repeats the last few turns before
it as history, then adds its new turns, and all of them count. Only a turn that is too long by itself
exceeds the budget, in a window of its own without history. Only new assistant turns count towards the
loss, so each one is learned once however often it is repeated.

In the output a turn reads ``<|role|>\\ntext<|end|>\\n``. Where the loss mask covers the text, the last
mark is ``<|learn|>``; where the turn is repeated, it is ``<|seen|>``. ``&``, ``<``, ``[`` and ``|`` inside texts
and roles are written as entities (``&amp;``), so no text can contain a control string of this or
another template, and ``read_turns`` gives the original back.

Everything is built from Spark's own functions. A conversation's turns meet in one task, as the
result has one text per window.

Defined results: null texts and roles are empty; turns are ordered by number, null first, ties by
role and text; repeated rows are turns of their own; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024  # tokens of a window
HISTORY_TURNS = 2
HISTORY_BUDGET = 256  # tokens of repeated turns
TURN_TOKENS = 4  # marks around a text
STRETCH = 256  # turns that are cut into windows at a time; a stretch begins a new window
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"), ("|", "&#124;"))
AFTER_A_TURN = r"(?<=<\|end\|>\n|<\|learn\|>\n|<\|seen\|>\n)"


def escaped(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def estimated_tokens(text: Column) -> Column:
    """Token count of a turn without its vocabulary: a quarter per character, and half per byte beyond one a character."""
    return F.ceil(F.length(text) / 4 + (F.octet_length(text) - F.length(text)) / 2) + TURN_TOKENS


def _planned(turn: DataFrame, budget: int, history_turns: int, history_budget: int) -> DataFrame:
    """``turn`` with its place ``at``, the place ``start`` at which its window begins, and the ``history`` turns that one would repeat."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "tokens")
    whole = Window.partitionBy("conv_id")
    turn = turn.withColumn("at", F.row_number().over(order))
    turn = turn.withColumn("system", F.min(F.when(F.col("role") == "system", F.struct("at", "tokens"))).over(whole))
    # Every window pays for the system turn once, so that turn is free where it stands.
    placed = Window.partitionBy("conv_id").orderBy("at")
    own = F.when(F.col("at") == F.col("system.at"), 0).otherwise(F.col("tokens"))
    turn = turn.withColumns({"own": own, "upto": F.sum(own).over(placed.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    room = F.lit(budget) - F.coalesce("system.tokens", F.lit(0))
    spare = F.least(F.lit(history_budget), room - F.col("own"))
    back = [F.col("upto") - F.col("own") - F.lag(F.col("upto") - F.col("own"), k).over(placed) for k in range(1, history_turns + 1)]
    fits = [F.coalesce(tokens <= spare, F.lit(False)) for tokens in back]
    turn = turn.withColumns({"history": sum((f.cast("int") for f in fits), F.lit(0)),
                             "limit": F.col("upto") - F.col("own") + room - F.greatest(F.lit(0), *[F.when(f, t) for f, t in zip(fits, back)], F.lit(0))})
    # Windows are filled turn by turn, a stretch of turns at a time, so that no array grows with the conversation.
    row = F.struct("at", "role", "text", "upto", "limit", "history", F.col("system.at").alias("system_at"))
    runs = turn.groupBy("conv_id", F.floor((F.col("at") - 1) / STRETCH)).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def add(state: Column, t: Column) -> Column:
        opens = t["upto"] > state["limit"]
        start = F.when(opens, t["at"]).otherwise(F.element_at(state["starts"], -1))
        return F.struct(F.when(opens, t["limit"]).otherwise(state["limit"]).alias("limit"), F.concat(state["starts"], F.array(start)).alias("starts"))

    nothing = F.struct(F.lit(-1).cast("bigint").alias("limit"), F.array(F.lit(0)).alias("starts"))
    starts = F.aggregate("turns", nothing, add, lambda state: F.slice(state["starts"], 2, F.size("turns")))
    rows = runs.withColumn("starts", starts).select("conv_id", F.explode(F.arrays_zip("turns", "starts")).alias("t"))
    return rows.select("conv_id", "t.turns.*", F.col("t.starts").alias("start"))


def format_windows(turns: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS,
                   history_budget: int = HISTORY_BUDGET) -> DataFrame:
    """(conv_id, window, formatted) from turns (conv_id, turn, role, text).

    A column ``tokens`` (whole numbers) gives the size of each turn; without it, sizes are estimated.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = estimated_tokens(text)
    if "tokens" in turns.columns:
        tokens = F.coalesce(F.greatest("tokens", F.lit(0)), tokens)
    turn = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), tokens.cast("bigint").alias("tokens"))
    turn = _planned(turn, budget, history_turns, history_budget)
    placed = Window.partitionBy("conv_id").orderBy("at")
    opens = F.col("start") == F.col("at")
    turn = turn.withColumn("window", F.sum(opens.cast("int")).over(placed.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    turn = turn.withColumn("windows", F.max("window").over(Window.partitionBy("conv_id")))
    # A turn is history to those of the next few turns that open a window and reach back to it.
    later = [F.lead(F.when(opens & (F.col("history") >= k), F.col("window")), k).over(placed) for k in range(1, history_turns + 1)]
    again = F.when((F.col("at") == F.col("system_at")) & (F.col("window") < F.col("windows")), F.sequence(F.col("window") + 1, F.col("windows"))).when(
        F.col("at") == F.col("system_at"), F.array().cast("array<int>")).otherwise(F.array_compact(F.array(*later).cast("array<int>")))
    rows = turn.withColumn("again", again).select(
        "conv_id", "at", "role", "text", F.posexplode(F.concat(F.array("window"), "again")).alias("copy", "window"))
    mark = F.when(F.col("copy") > 0, "seen").when(F.col("role") == "assistant", "learn").otherwise("end")
    written = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"), escaped(F.col("text")), F.lit("<|"), mark, F.lit("|>\n"))
    pieces = rows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(F.struct("at", written.alias("piece")))).alias("pieces"))
    return pieces.select("conv_id", "window", F.array_join("pieces.piece", "").alias("formatted"))


def read_turns(windows: DataFrame) -> DataFrame:
    """(conv_id, window, at, role, text, mark) of every turn in formatted windows."""
    pieces = windows.select("conv_id", "window", F.posexplode(F.split("formatted", AFTER_A_TURN)).alias("at", "piece")).where("piece != ''")
    body = F.expr("substring(piece, instr(piece, '|>') + 3)")
    return pieces.select(
        "conv_id", "window", "at",
        unescaped(F.expr("substring(piece, 3, instr(piece, '|>') - 3)")).alias("role"),
        unescaped(F.substring_index(body, "<|", 1)).alias("text"),
        F.regexp_extract("piece", r"<\|(\w+)\|>\n$", 1).alias("mark"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its loss text, read back from the formatted windows."""
    turn = F.struct("window", "at", "role", "text", "mark")
    turns = read_turns(windows).where("mark != 'seen'").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["mark"] == "learn"), lambda t: t["text"]), "")
    chars = windows.groupBy("conv_id").agg(F.sum(F.length("formatted")).alias("formatted_chars"))
    return turns.withColumn("learned", learned).join(chars, "conv_id").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
