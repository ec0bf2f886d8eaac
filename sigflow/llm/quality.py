"""Rule-based quality filter: text statistics held against a table of thresholds, in one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigflow.operators.common import compute_once

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on with as was by are this
    der die das und in den von zu mit sich des auf für ist nicht ein eine
    de la le les et des en un une du que est pour dans qui
    de la que el en y a los se del las un por con no una
""".split()
_STOP_FORMS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})

# rule, numerator, denominator, least and greatest value of a good text; a short text may do without stop words
THRESHOLDS = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", 0.0, 0.1),
    ("words_per_stop_word", "n_words", "n_stop_words + 1", 0.0, 40.0),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
]


def _shifted(hashes: Column, by: int) -> Column:
    return F.slice(hashes, by + 1, F.size(hashes) + 1)


def _windows(hashes: Column) -> Column:
    """A hash of each five neighbours, built from pairs; the last four entries are padding."""
    joined = lambda a, b: F.xxhash64(a, b)
    pairs = F.zip_with(hashes, _shifted(hashes, 1), joined)
    fours = F.zip_with(pairs, _shifted(pairs, 2), joined)
    return F.zip_with(fours, _shifted(hashes, 4), joined)


def text_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and counts over each whole text; a null text counts as empty.

    `n_repeat_words` counts the words inside five-word windows that occur more
    than once.  Windows are compared by hash: equal ones meet after sorting, so
    the work grows with the length of a text and not with its square.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = compute_once(df, ["doc_id", "text"], "words",
                      F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    df = compute_once(df, ["doc_id", "text", "words"], "lines",
                      F.filter(F.split("text", "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != ""))
    df = df.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(_STOP_FORMS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("_hashes"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words"]
    df = compute_once(df, counts, "_hashes", F.col("_hashes"))
    df = compute_once(df, counts, "_windows", F.slice(
        _windows(F.col("_hashes")), 1, F.greatest(F.size("_hashes") - 4, F.lit(0))))
    df = compute_once(df, counts, "_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda e, i: F.coalesce(e["h"] == F.get("_sorted", i)["h"], F.lit(False))
    repeated = F.array_sort(F.transform(F.filter("_sorted", lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 5).alias("end"), (a["n"] + i + 5 - F.greatest(a["end"], i)).alias("n")), lambda a: a["n"])
    return df.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def judge_quality(statistics: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """The statistics with `base_failed`, `failed_rules` and `kept`.

    Texts of under ten words, or with over a fifth of their words in repeated
    windows, fail outright.  The others are kept if every ratio of the table
    lies within its bounds; a ratio over nothing counts as 0.
    """
    failed = []
    for rule, above, below, least, most in thresholds:
        ratio = F.coalesce(F.try_divide(F.expr(above), F.expr(below)), F.lit(0.0))
        failed.append(F.when(~ratio.between(least, most), F.lit(rule)))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (statistics.withColumn("base_failed", base).withColumn("failed_rules", F.array_compact(F.array(*failed)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
