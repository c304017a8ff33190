"""Benchmark decontamination by question templates.

Numbers, names and units are what changes when a question is re-used with new
parameters.  In the template of a text they are typed placeholders, and windows
of the templates are matched by hash.  A match counts only if the replaced
values are consistent: equal values of the benchmark stand for equal values in
the document, and different ones for different ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrelay.sources.workspace import materialize

WINDOW, SIMILARITY = 5, 0.8
#: Benchmark windows sent to the tasks at once; more are matched in several passes.
WINDOWS_A_PASS = 500_000
#: Units that a question may swap for one another; they count after a number only.
UNITS = ("mm cm m km mg g kg ml l s min h inch inches feet foot yards miles pounds ounces "
         "dollars euros cents seconds minutes hours days weeks months years meters metres "
         "kilometers kilometres grams kilograms liters litres degrees percent").split()
#: Marks before a name and a unit, and in place of a number.
NAME, UNIT, NUMBER = "\u0001", "\u0002", "\u0003"
#: A capitalised word inside a sentence; the first word of a sentence tells nothing.
NAME_PATTERN = r"(?<=[\p{L}\p{N},;:] )(\p{Lu}\p{Ll}+)"
UNIT_PATTERN = rf"(?<=\p{{N}} ?)({'|'.join(sorted(UNITS, key=len, reverse=True))}|[%€$£°])(?!\p{{L}})"
NUMBER_PATTERN = r"\p{N}+(?:[.,]\p{N}+)*"
WORD_PATTERN = rf"[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+|{UNIT}.|{NUMBER_PATTERN}"
TEMPLATE_PATTERN = rf"[{NAME}{UNIT}{NUMBER}]|[\p{{L}}\p{{M}}]+"


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """``(key, words, windows)``: marked lower-case words and the hash of each template window."""
    # Callers explode with the outer form: for the plain one Spark would add a filter on the
    # windows below, which repeats the splitting for every window.
    def words(text: Column, pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    plain = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{NAME}{UNIT}{NUMBER}]", " ")
    named = F.regexp_replace(plain, NAME_PATTERN, f"{NAME}$1")
    marked = F.lower(F.regexp_replace(named, UNIT_PATTERN, f"{UNIT}$1"))
    template = F.regexp_replace(
        F.regexp_replace(F.col("marked"), rf"([{NAME}{UNIT}])(?:[\p{{L}}\p{{M}}]+|.)", "$1"),
        NUMBER_PATTERN, NUMBER)
    cut = texts.select(key, marked.alias("marked")).select(
        key, words(F.col("marked"), WORD_PATTERN).alias("words"),
        words(template, TEMPLATE_PATTERN).alias("template"))
    starts = F.when(F.size("template") >= WINDOW,
                    F.sequence(F.lit(0), F.size("template") - WINDOW))
    hashes = F.transform(starts, lambda i: F.xxhash64(
        *(F.get("template", i + k) for k in range(WINDOW))))
    return cut.select(key, "words", hashes.alias("windows"))


def _same_template(pair: Column) -> Column:
    """Whether two paired words are equal or values of the same kind."""
    kinds = [F.substring(pair[side], 1, 1) for side in ("item", "doc")]
    numbers = kinds[0].rlike(r"\p{N}") & kinds[1].rlike(r"\p{N}")
    return (pair["item"] == pair["doc"]) | numbers | (
        (kinds[0] == kinds[1]) & kinds[0].isin(NAME, UNIT))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, coverage, changed_values``.

    ``coverage`` is the share of the item's template windows found in the
    document, at least ``SIMILARITY``; ``changed_values`` counts the values
    that the document replaced, zero for a verbatim copy.

    All windows of all documents are compared with all benchmark windows.  The
    benchmark side is sent to the tasks in passes of bounded size, so the
    documents are never shuffled.  NULL texts have no windows, rows with a NULL
    id and items shorter than a window match nothing, repeated rows count once,
    and empty tables give no rows.
    """
    items = materialize(
        _windows(benchmark.where("item_id is not null").dropDuplicates(["item_id"]), "item_id")
        .select("item_id", "words", F.size("windows").alias("item_windows"),
                F.posexplode_outer("windows").alias("item_at", "hash"))
        .select("item_id", "item_windows", "item_at", "hash",
                F.slice("words", F.col("item_at") + 1, WINDOW).alias("item_words")),
        "benchmark_windows")
    passes = max(1, -(-items.count() // WINDOWS_A_PASS))
    windows = _windows(docs.where("doc_id is not null"), "doc_id").select(
        "doc_id", "words", F.posexplode_outer("windows").alias("at", "hash"))
    hits = reduce(DataFrame.union, (
        windows.join(F.broadcast(items.where(F.pmod("hash", F.lit(passes)) == n)), "hash")
        for n in range(passes)))
    pairs = F.arrays_zip(F.col("item_words").alias("item"),
                         F.slice("words", F.col("at") + 1, WINDOW).alias("doc"))
    # A passage keeps the distance between both positions until words are added or left out.
    runs = (hits.select("doc_id", "item_id", "item_windows", "item_at",
                        (F.col("at") - F.col("item_at")).alias("shift"), pairs.alias("pairs"))
            .groupBy("doc_id", "item_id", "item_windows", "shift")
            .agg(F.collect_set("item_at").alias("found"),
                 F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs")))
    one_to_one = [F.size(F.array_distinct(F.col("pairs")[side])) == F.size("pairs")
                  for side in ("item", "doc")]
    changed = F.size(F.filter("pairs", lambda p: p["item"] != p["doc"]))
    found = F.size(F.array_distinct(F.flatten(F.collect_list("found"))))
    return (runs.where(one_to_one[0] & one_to_one[1] & F.forall("pairs", _same_template))
            .groupBy("doc_id", "item_id", "item_windows")
            .agg((found / F.col("item_windows")).alias("coverage"),
                 F.max(changed).alias("changed_values"))
            .where(F.col("coverage") >= SIMILARITY)
            .select("doc_id", "item_id", "coverage", "changed_values"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; all columns as given."""
    leaked = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
