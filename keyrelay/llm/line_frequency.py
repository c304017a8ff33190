"""Quality rules: text statistics and lines repeated across a source's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.sources.workspace import materialize

MIN_WORDS, REPEAT_WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20
#: A line is boilerplate if so many distinct texts of a source have it, however large the source is.
LINE_TEXTS = 10
#: A document is depleted if removing boilerplate leaves less than this share of its words.
MIN_KEPT_SHARE = 0.5
WORD = r"[^\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given as hashes) that occur more than once.

    Windows are sorted by hash, those equal to a neighbour are put back in
    order, and each adds the words that the one before did not cover.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(F.array(placed), starts)[0]

    def starts(placed: Column) -> Column:
        repeated = F.filter(placed, lambda w, i: (F.get(placed, i - 1)["h"] == w["h"])
                            | (F.get(placed, i + 1)["h"] == w["h"]))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda w: w["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).alias("n"),
                                  i.alias("last")),
            lambda a: a["n"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0)


def _text_hash() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_hash")


def text_rules(docs: DataFrame) -> DataFrame:
    """Per row: its source, the hashes of its text and lines, and the text's base statistics."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select("source", text.alias("text"), _words(text).alias("words"))
    starts = F.when(F.size("words") >= REPEAT_WINDOW,
                    F.sequence(F.lit(0), F.size("words") - REPEAT_WINDOW))
    windows = words.select(
        "*", F.coalesce(F.transform(starts, lambda i: F.xxhash64(
            *(F.get("words", i + k) for k in range(REPEAT_WINDOW)))), F.array().cast("array<long>"))
        .alias("windows"),
        F.filter(F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(
            i.alias("at"), line.alias("text"))), lambda line: line["text"].rlike(WORD)).alias("lines"))
    counted = windows.select(
        "source", _text_hash(),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines.text"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(
            line["at"].alias("at"),
            F.xxhash64(F.trim(F.regexp_replace(F.lower(line["text"]), r"\s+", " "))).alias("line"),
            F.regexp_count(line["text"], F.lit(WORD)).alias("words"))).alias("lines"))
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def boilerplate_lines(rules: DataFrame) -> DataFrame:
    """``source, line``: normalised lines found in too many of a source's texts.

    ``rules`` has each text of a source once, so a text is not boilerplate for being copied.
    """
    return (rules.select("source", F.explode(F.array_distinct("lines.line")).alias("line"))
            .groupBy("source", "line").agg(F.count("*").alias("found"))
            .where(F.col("found") >= LINE_TEXTS).select("source", "line"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its text without boilerplate lines, statistics, and whether to keep it.

    The statistics and ``base_failed`` are those of the whole text, and
    ``boilerplate_words`` counts the words in the removed lines.  A document is
    ``kept`` if it passes the base rules and the removal does not deplete it.
    NULL texts have no words and fail; a NULL source is a source like any other;
    repeated rows are judged each; an empty table gives no rows.  Windows and
    lines are compared by 64-bit hashes, texts by 128-bit ones.
    """
    rules = materialize(text_rules(docs).dropDuplicates(["source", "text_hash"]), "text_rules")
    common = materialize(boilerplate_lines(rules), "boilerplate").select(
        F.col("source").alias("of"), F.col("line").alias("common"))
    lost = (rules.select("source", "text_hash", F.explode("lines").alias("l"))
            .join(common, F.col("source").eqNullSafe(F.col("of")) & (F.col("l.line") == F.col("common")))
            .groupBy(F.col("source").alias("of"), F.col("text_hash").alias("of_text"))
            .agg(F.collect_list("l.at").alias("gone"), F.sum("l.words").alias("boilerplate_words")))
    same_text = F.col("source").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    depleted = F.col("n_words") - F.col("boilerplate_words") < MIN_KEPT_SHARE * F.col("n_words")
    judged = materialize(
        rules.drop("lines").join(lost, same_text, "left").drop("of", "of_text")
        .fillna(0, ["boilerplate_words"]).withColumn("kept", ~F.col("base_failed") & ~depleted)
        .withColumnsRenamed({"source": "of", "text_hash": "of_text"}), "judged_texts")
    left = F.array_join(F.filter(F.split("text", "\n", -1),
                                 lambda _, i: ~F.array_contains("gone", i)), "\n")
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), _text_hash())
    return (texts.join(judged, same_text)
            .withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left))
            .drop("source", "text_hash", "of", "of_text", "gone"))
