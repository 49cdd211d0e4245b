"""Quality rules: text statistics, then a log-likelihood ratio between trusted text and the whole corpus.

Two multinomials over hashed word unigrams and bigrams are counted, one over a
trusted set of documents and one over every document.  A document whose mean
log ratio falls below a fixed threshold uses words that trusted text does not.
Everything is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.session import store

SPACES = " \t\n\x0b\f\r"
FEATURES = 1 << 14
# Trusted documents that the target distribution is counted over, at most.
TRUSTED_DOCS = 20_000
# Mean log ratio a word and pair of words needs; sound text lies around 0.
THRESHOLD = -0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, words, row) of every row; a null text counts as empty, row holds all columns."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.struct("*").alias("row"))
    trimmed = F.btrim("text", F.lit(SPACES))
    return rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")))


def features(words: Column) -> Column:
    """Hashed feature numbers of an array column's words and of its pairs of neighbours."""

    def bucket(*c: Column) -> Column:
        return F.pmod(F.xxhash64(*c), F.lit(FEATURES)).cast("int")

    return F.flatten(F.transform(words, lambda w, i: F.array(bucket(w), bucket(w, F.get(words, i + 1)))))


def statistics(rows: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to rows of ``tokens``.

    n_repeat_words counts the words inside 3-word windows that occur twice or
    more in the text, the first occurrence included.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.select("*", lines.alias("lines"), windows.alias("windows"))
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rows = rows.select("*", placed.alias("placed"))

    def same(e: Column, i: Column) -> Column:
        return F.coalesce(F.get("placed", i)["h"] == e["h"], F.lit(False))

    repeated = F.filter("placed", lambda e, i: same(e, i + 1) | (F.when(i > 0, same(e, i - 1)).otherwise(False)))
    covered = F.flatten(F.transform(repeated, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))
    return rows.select(
        "id", "text", "words", "row",
        (F.size("words")).cast("long").alias("n_words"),
        (F.length(F.array_join("words", ""))).cast("long").alias("word_chars"),
        (F.regexp_count("text", F.lit("[#*$%&|<>]"))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.when(F.col("placed").isNull(), 0).otherwise(F.size(F.array_distinct(covered)))).cast("long").alias("n_repeat_words"),
    )


def log_ratios(rows: DataFrame, trusted: DataFrame) -> Column:
    """Array literal with log(p_trusted / p_corpus) of every feature, both smoothed by one.

    ``rows`` holds (id, words) of the corpus, ``trusted`` the ids (column id)
    of the trusted documents, of which the TRUSTED_DOCS first by hash count.
    """
    some = trusted.where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(TRUSTED_DOCS)
    marked = rows.join(F.broadcast(some.withColumn("trusted", F.lit(1))), "id", "left")
    counts = marked.select("trusted", F.explode(features(F.col("words"))).alias("feature")).groupBy("feature").agg(
        F.count("trusted").alias("t"), F.count("*").alias("c")).collect()
    t, c = [1] * FEATURES, [1] * FEATURES
    for feature, n_trusted, n_all in counts:
        t[feature] += n_trusted
        c[feature] += n_all
    if sum(t) == FEATURES:  # nothing is trusted: no evidence either way
        t = c
    shift = math.log(sum(c) / sum(t))
    values = ",".join(repr(math.log(a / b) + shift) for a, b in zip(t, c))
    # Text that the optimizer folds into one array constant.
    return F.split(F.lit(values), ",").cast("array<double>")


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Returns id, the statistics, base_failed (under 50 words, or over half of
    them in repeated windows), log_ratio (mean over the text's features, null
    without words) and kept.
    """
    return _judged(docs, trusted, id_col, text_col, threshold).drop("row")


def sound(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Rows are stored with their verdict first: the optimizer would repeat the
    verdict's whole computation inside a filter on it.
    """
    verdicts = store(_judged(docs, trusted, id_col, text_col, threshold).select("row", "kept"), "verdicts")
    return verdicts.where("kept").select(*(F.col("row")[c].alias(c) for c in docs.columns))


def _judged(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    rows = tokens(docs, id_col, text_col)
    ratios = log_ratios(rows, trusted)
    found = F.transform(features(F.col("words")), lambda f: F.get(ratios, f))
    scored = statistics(rows).withColumn(
        "log_ratio", F.aggregate(found, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.col("n_words") * 2, F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.drop("text", "words").withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("log_ratio") >= threshold))
