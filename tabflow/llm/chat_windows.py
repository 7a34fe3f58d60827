"""Chat formatting: conversations as training windows within a token budget.

Prefix sums of turn tokens cut a conversation into spans of whole turns.  Each window
holds the system turn, a limited history repeated from the span before, and its own
turns.  Only assistant texts that no earlier window trained on are in the loss mask.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Control strings inside texts get one more backslash between ``<`` and ``|``, which
:func:`read_turns` takes away again.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TOKEN = r"\w+|[^\w\s]"
SPANS = "array<struct<start:int,length:int>>"


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` cannot occur in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: ``conv_id``, ``window``, ``formatted``, ``loss`` and ``n_repeated``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``loss`` lists the code-point spans of ``formatted`` to train on, and ``n_repeated``
    counts the leading turns that an earlier window already holds.  A window keeps to
    ``budget`` tokens (words and single signs) unless one turn or the system turn alone
    exceeds it.  Null roles and texts count as empty, turns with equal numbers are
    ordered by role and text, rows without ``conv_id`` form one conversation, and an empty table gives no
    windows.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    said = said.withColumn("tokens", F.greatest(F.regexp_count("text", F.lit(TOKEN)), F.lit(1)).cast("long"))
    said = said.withColumns({"seq": F.row_number().over(ordered), "stop": F.sum("tokens").over(so_far)})
    is_system = (F.col("seq") == 1) & (F.col("role") == "system")
    said = said.withColumn("system_tokens", F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(so_far))
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(1))
    begin = F.col("stop") - F.col("tokens")
    piece = F.struct(
        "seq",
        begin.alias("begin"),
        is_system.alias("system"),
        (F.col("role") == "assistant").alias("target"),
        F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
    )
    # Turns within one cell of the token line share a span; a turn across a border has its own.
    offset = F.col("system_tokens")
    cells = F.struct(
        F.floor(F.greatest(begin - offset, F.lit(0)) / room).alias("first"),
        F.floor(F.greatest(F.col("stop") - offset - 1, F.lit(0)) / room).alias("last"),
    )
    spans = said.groupBy("conv_id", cells.alias("cells")).agg(F.sort_array(F.collect_list(piece)).alias("own"))

    by_span = Window.partitionBy("conv_id").orderBy("cells")
    before = F.coalesce(F.lag("own").over(by_span), F.slice("own", 1, 0))
    system = F.first(F.filter("own", lambda x: x["system"])).over(by_span.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = spans.select("conv_id", "own", F.row_number().over(by_span).alias("window"), before.alias("before"), system.alias("system"))
    since = F.col("own")[0]["begin"] - history
    repeated = F.concat(
        F.when(F.col("window") > 1, F.col("system")).otherwise(F.slice("own", 1, 0)),
        F.filter("before", lambda x: ~x["system"] & (x["begin"] >= since)),
    )
    windows = spans.select("conv_id", "window", F.size(repeated).alias("n_repeated"), F.concat(repeated, F.col("own")).alias("parts"))

    def step(done: Column, x: Column) -> Column:
        begins = done["at"] + F.length(x["head"])
        span = F.struct(begins.alias("start"), F.length(x["body"]).alias("length"))
        fresh = x["target"] & (x["seq"] >= done["from"])
        return F.struct(
            (begins + F.length(x["body"]) + len(END)).alias("at"),
            done["from"].alias("from"),
            F.when(fresh, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).cast(SPANS).alias("spans"),
        )

    first_own = F.get("parts", F.col("n_repeated"))["seq"]
    start = F.struct(F.lit(0).alias("at"), first_own.alias("from"), F.array().cast(SPANS).alias("spans"))
    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", start, step, lambda done: done["spans"]).alias("loss"),
        "n_repeated",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a window as an array of (role, text), read from its text alone."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def turn(x: Column) -> Column:
        line = F.substring_index(x, "\n", 1)
        role = F.substring(line, F.lit(len(START) + 1), F.length(line))
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substring(x, F.length(line) + 2, F.length(x))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Per conversation, what its windows hold once repeated turns are left out.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss masks, in order.
    """
    windows = chat_windows(turns, budget, history)
    own = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.length("formatted"))
    learned = F.transform("loss", lambda x: unescape(F.substring(F.col("formatted"), x["start"] + 1, x["length"])))
    parts = windows.select(
        "conv_id",
        F.length("formatted").cast("long").alias("chars"),
        F.struct("window", own.alias("turns"), F.array_join(learned, "").alias("learned")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    told = F.flatten(F.transform("parts", lambda x: x["turns"]))
    whole = whole.select("conv_id", "formatted_chars", told.alias("told"), F.array_join(F.transform("parts", lambda x: x["learned"]), "").alias("learned"))
    line = F.array_join(F.transform("told", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("told").cast("long").alias("n_turns"),
        F.sha2(line, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
