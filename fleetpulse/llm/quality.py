"""Quality rules: measures of each text, and site-wide template lines.

A line that stands in many documents of a host (menus, notices, calls to subscribe) says nothing about
any of them. Such lines are found by counting, over all documents, how many different texts of a host
hold each line; texts that share most of their lines count once. Template lines are taken out, and a
document of which little is left is rejected. Everything runs as DataFrame expressions in two scans of
the texts; only hashes of lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept, table

TEMPLATE_DOCUMENTS = 20
TEMPLATE_PERCENT = 1.0
"""A template line stands in at least so many different texts of its host, and in this share of them.
Copies and near copies of a text count once. The share also bounds the number of template lines of a host."""
LEFT_PERCENT = 20
"""A document is rejected if fewer of its words are left without template lines."""
MIN_WORDS = 20
REPEATED_PERCENT = 30
"""Texts with fewer words, or with more of their words in repeated runs, fail."""
RUN_WORDS = 8
BROADCAST_HOSTS = 200_000
"""Hosts whose template lines are sent to every executor; with more, documents are joined by host."""
BROADCAST_LINES = 1_000_000
"""Recurring lines that are sent to every executor; with more, lines are joined by a shuffle."""

_SPACE = r"[ \t-\r]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _plain_line(line: Column) -> Column:
    """A line without differences in case, digits and spacing."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), _SPACE, " "))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_plain_line(line))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def _counted_lines(documents: DataFrame) -> DataFrame:
    """The different texts of each host, with their different lines: ``source, copy, lines``."""
    plain = F.transform(_lines(F.col("text")), _plain_line)
    lines = F.transform(plain, lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars")))
    texts = documents.where("text is not null")
    host = F.coalesce("source", F.lit("")).alias("source")
    return texts.select(host, F.xxhash64("text").alias("copy"), F.array_distinct(lines).alias("lines")).distinct()


def _usual_lines(found: DataFrame, keys: DataFrame) -> DataFrame:
    """For each line of ``keys``, the recurring lines that stand in at least half of the texts with it:
    ``source, key, usual``."""
    texts = found.select("source", "lines", F.explode("lines").alias("key")).join(keys, ["source", "key"], "left_semi")
    together = texts.select("source", "key", F.explode("lines").alias("line")).groupBy("source", "key", "line").agg(F.count("*").alias("n"))
    most = together.groupBy("source", "key").agg(F.max("n").alias("texts"), F.collect_list(F.struct("n", "line")).alias("lines"))
    usual = F.filter("lines", lambda line: 2 * line["n"] >= F.col("texts"))
    return most.select("source", "key", F.transform(usual, lambda line: line["line"]).alias("usual"))


def template_lines(documents: DataFrame) -> DataFrame:
    """The template lines of each host: ``source, templates`` (an array of line hashes).

    Pages of a template and near copies of one text both consist mostly of recurring lines. But a page has all
    the usual lines and adds its own, while a near copy has changed lines in place of usual ones. Near copies
    count once for each different lowest hash of their recurring lines, which they mostly have in common.
    """
    texts = kept(_counted_lines(documents), "text-lines")
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    lines = texts.select("source", "copy", F.size("lines").alias("all_lines"), chars.alias("all_chars"), F.inline("lines"))
    recurring = lines.groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_DOCUMENTS)
    recurring = kept(recurring.select("source", "line"), "recurring-lines")
    few = recurring.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES
    found = lines.join(F.broadcast(recurring) if few else recurring, ["source", "line"])
    found = found.groupBy("source", "copy", "all_lines", "all_chars").agg(
        F.collect_list("line").alias("lines"), F.sum("chars").alias("chars")
    )
    mostly = (2 * F.size("lines") > F.col("all_lines")) & (2 * F.col("chars") > F.col("all_chars"))
    own = (F.col("all_lines") - F.size("lines")).alias("own_lines")
    found = kept(found.select("source", "copy", own, "lines", F.when(mostly, F.array_min("lines")).alias("key")), "recurring-parts")
    keys = found.where("key is not null").select("source", "key").distinct()
    usual = kept(_usual_lines(found, keys), "usual-lines")
    few = usual.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    changed = F.size(F.array_except("usual", "lines")) >= F.col("own_lines")
    found = found.join(F.broadcast(usual) if few else usual, ["source", "key"], "left")
    found = found.withColumn("near_copy", F.coalesce(changed, F.lit(False)))
    one = F.when(F.col("near_copy"), F.col("key")).otherwise(F.col("copy"))
    found = kept(found.select("source", "near_copy", one.alias("one"), "lines"), "near-copies")

    counts = found.select("source", "one", F.explode("lines").alias("line")).distinct().groupBy("source", "line").agg(F.count("*").alias("n"))
    near = found.where("near_copy").groupBy("source", "one").agg(F.count("*").alias("texts"))
    near = near.groupBy("source").agg(F.sum(F.col("texts") - 1).alias("more"))
    totals = texts.groupBy("source").agg(F.count("*").alias("texts")).join(near, "source", "left")
    totals = totals.select("source", (F.col("texts") - F.coalesce("more", F.lit(0))).alias("documents"))
    return (
        counts.where(F.col("n") >= TEMPLATE_DOCUMENTS)
        .join(totals, "source")
        .where(F.col("n") * 100 >= F.col("documents") * TEMPLATE_PERCENT)
        .groupBy("source")
        .agg(F.collect_list("line").alias("templates"))
    )


def _longer_runs(runs: Column, apart: int) -> Column:
    """Hashes of runs twice as long, each from a run and the one that begins ``apart`` words on."""
    later = F.slice(runs, F.lit(apart + 1), F.size(runs))
    return F.zip_with(F.slice(runs, F.lit(1), F.size(later)), later, lambda a, b: F.xxhash64(a, b))


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words inside runs of :data:`RUN_WORDS` words found twice or more.

    Runs are compared by 64-bit hashes, sorted with their places only where a text repeats any."""
    rows = rows.withColumn("runs", F.when(F.col("n_words") >= RUN_WORDS, _longer_runs(F.col("words"), 1)))
    rows = rows.withColumn("runs", _longer_runs(F.col("runs"), 2))
    rows = rows.withColumn("runs", _longer_runs(F.col("runs"), 4))
    placed = F.transform("runs", lambda run, place: F.struct(run.alias("run"), place.alias("place")))
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("ordered", F.when(repeats, F.sort_array(placed)))
    beside = lambda i: F.get(F.col("ordered"), i)["run"]
    again = F.filter("ordered", lambda e, i: beside(i - 1).eqNullSafe(e["run"]) | beside(i + 1).eqNullSafe(e["run"]))
    places = F.sort_array(F.transform(again, lambda e: e["place"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(-RUN_WORDS).alias("last")),
        lambda found, place: F.struct(
            (found["words"] + F.least(F.lit(RUN_WORDS), place - found["last"])).alias("words"), place.alias("last")
        ),
        lambda found: found["words"].cast("long"),
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("runs", "ordered")


def quality_report(documents: DataFrame) -> DataFrame:
    """Measure every text and judge it.

    Returns all columns of ``documents`` under ``document``, and: ``n_words`` (ends at ASCII white
    space), ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines equal to an earlier one, blank ones aside), ``n_repeat_words`` (in runs of eight words
    found more than once), ``base_failed`` (too short or too repetitive), ``left_words`` and
    ``left_text`` (without template lines), and ``kept``. A null text has no words and fails. Null
    hosts count as one host. Repeated rows are judged alike.
    """
    templates = kept(template_lines(documents), "template-lines")
    few = templates.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    templates = F.broadcast(templates) if few else templates
    rows = documents.select(F.struct("*").alias("document"))
    text = F.coalesce("document.text", F.lit(""))
    rows = rows.select("document", F.coalesce("document.source", F.lit("")).alias("source"), text.alias("text")).join(
        templates, "source", "left"
    )
    rows = rows.withColumn("words", _words(F.col("text"))).withColumn("n_words", F.size("words").cast("long"))
    rows = _with_repeated_words(rows)
    lines = _lines(F.col("text"))
    stays = lambda line: ~F.array_contains("templates", _line_key(line))
    left = F.when(F.col("templates").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    )
    rows = rows.withColumn("left_text", left)
    left_words = F.when(F.col("templates").isNull(), F.col("n_words")).otherwise(F.size(_words(F.col("left_text"))))
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > REPEATED_PERCENT * n_words)
    return rows.select(
        "document",
        "n_words",
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        left_words.cast("long").alias("left_words"),
        "left_text",
    ).withColumn("kept", ~F.col("base_failed") & (100 * F.col("left_words") >= LEFT_PERCENT * n_words))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, without template lines, with the columns of ``documents``."""
    row = F.struct(*(F.col("left_text" if c == "text" else f"document.`{c}`").alias(c) for c in documents.columns))
    # A plain filter would be pushed down together with copies of every measure it depends on.
    return quality_report(documents).select(F.inline(F.when(F.col("kept"), F.array(row))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    report = quality_report(table(spark, folder, "documents"))
    return report.select(F.col("document.doc_id").alias("doc_id"), *(c for c in report.columns if c not in ("document", "left_text")))
