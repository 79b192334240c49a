"""Chat transcripts for training, rebuilt from event logs.

Chat servers log what happened, not what was said in the end: messages begin, text streams in piece by
piece, answers are regenerated and messages edited. Events are dealt out by conversation once, and all
folding, ordering and rendering then happens where they lie, in DataFrame expressions.

In the rendered text each turn stands between markers. An assistant's text is the training target::

    [INST]user
    Hello[/INST]<s>Hi!</s>

Markers inside texts get a backslash and ``e`` after their first character, and backslashes are
doubled, so a text can neither end its own turn nor lose anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def _escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(?=/?(?:s>|INST\]))", r"$1\\e")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|e)", "$1")


def _escaped_role(role: Column) -> Column:
    return F.replace(_escaped(role), F.lit("\n"), F.lit("\\n"))


def _unescaped_role(role: Column) -> Column:
    return _unescaped(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log into messages: ``conv_id, place, role, text``.

    ``events`` has ``conv_id``, ``seq`` (the order in the conversation), ``message`` (names a message
    in it), ``event``, ``role`` and ``text``. ``start`` begins a message, ``delta`` adds text to it,
    ``edit`` replaces its text, and ``regenerate`` drops its text, which deltas then build anew. A
    message stands at the ``place`` of its first event and has the first role given. An event
    delivered twice counts once. Null texts and roles count as empty, null ids as an id of their own,
    and other columns are not read.
    """
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["event"] != "delta", i))
    log = log.withColumn("begin", F.coalesce(F.array_max(resets), F.lit(0)))
    texts = F.transform(F.slice("log", F.col("begin") + 1, F.size("log")), lambda e: e["text"])
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select(
        "conv_id",
        F.struct(F.get("log", F.lit(0))["seq"].alias("seq"), "message").alias("place"),
        F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
        F.array_join(texts, "").alias("text"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """Render every conversation of a log (see :func:`final_messages`): ``conv_id``, ``formatted``,
    and ``loss_spans``, the places of the assistants' texts in it, in characters from ``start`` up to
    ``end``."""
    trained = F.col("role") == ASSISTANT
    head = F.when(trained, "<s>").otherwise(F.concat(F.lit("[INST]"), _escaped_role(F.col("role")), F.lit("\n")))
    turns = final_messages(events).select(
        "conv_id", "place", trained.alias("trained"), head.alias("head"), _escaped(F.col("text")).alias("body"),
        F.when(trained, "</s>").otherwise("[/INST]").alias("tail"),
    )
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("turn", F.concat("head", "body", "tail"))
    end = F.sum(F.char_length("turn")).over(upto) - F.char_length("tail")
    turns = turns.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("body"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "turn", "trained", "start", "end"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return chats.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\])"), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        inside = F.regexp_replace(turn, r"^\[INST\]|\[/INST\]$", "")
        role = F.substring_index(inside, "\n", 1)
        said = F.substring(inside, F.char_length(role) + 2, F.char_length(inside))
        answer = F.regexp_replace(turn, "^<s>|</s>$", "")
        is_answer = turn.startswith("<s>")
        return F.struct(
            F.when(is_answer, ASSISTANT).otherwise(_unescaped_role(role)).alias("role"),
            _unescaped(F.when(is_answer, answer).otherwise(said)).alias("text"),
        )

    return F.transform(turns, read)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum them up: ``conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars``."""
    # With four bytes for each character, a span is found without counting through the text.
    rows = chats.withColumn("wide", F.encode("formatted", "UTF-32")).withColumn("turns", read_turns(F.col("formatted")))
    cut = lambda s: F.substring(F.col("wide"), (4 * s["start"] + 1).cast("int"), (4 * (s["end"] - s["start"])).cast("int"))
    loss = F.transform("loss_spans", lambda s: _unescaped(F.decode(cut(s), "UTF-32")))
    rows = rows.withColumn("loss", F.array_join(loss, ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
