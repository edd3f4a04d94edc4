"""Quality rules: a table of thresholds compiled into one projection.

Every rule bounds one measure of a text.  The measures are built-in column
expressions, so a scan, one projection and no user function decide each document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import SPACE, WORD

WINDOW = 8
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are with as be by this or from at "
    "der die das und in zu den von mit ist im dem nicht ein eine als auf "
    "le la les de des et du un une que qui en pour dans par sur est "
    "el los las del se por con una para su al lo").split()
#: measure, least and most allowed value; None leaves a side open.
RULES = (
    ("n_words", 20, None),
    ("repeat_words_percent", None, 30),
    ("mean_word_chars", 2, 12),
    ("symbols_per_100_words", None, 20),
    ("stop_words_percent", 5, None),
    ("dup_lines_percent", None, 30),
)
#: Rules that a text must pass before the others count.
BASE = ("n_words", "repeat_words_percent")


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    Hashes are sorted with their places; equal ones then stand side by side, and
    each repeated window adds the words up to the next one's start.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(p: Column) -> Column:
        twice = F.filter(p, lambda x, k: x["h"].eqNullSafe(F.get(p, k + 1)["h"])
                         | ((k > 0) & x["h"].eqNullSafe(F.get(p, k - 1)["h"])))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(s: Column) -> Column:
        steps = F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    found = F.transform(F.transform(F.array(placed), starts), covered)[0]
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and ratios that the rules bound (null text: empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))) \
        .otherwise(F.array().cast("array<long>"))
    stops = F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS)))
    read = docs.withColumns({"_text": text, "_words": words, "_lines": lines}).withColumn("_windows", windows)
    counted = read.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_windows")).cast("long"),
        "n_stop_words": stops.cast("long"), "n_lines": F.size("_lines").cast("long")})
    each = F.greatest("n_words", F.lit(1))
    return counted.drop("_text", "_words", "_lines", "_windows").withColumns({
        "repeat_words_percent": 100 * F.col("n_repeat_words") / each, "mean_word_chars": F.col("word_chars") / each,
        "symbols_per_100_words": 100 * F.col("n_symbols") / each, "stop_words_percent": 100 * F.col("n_stop_words") / each,
        "dup_lines_percent": 100 * F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))})


def passes(rules: tuple) -> Column:
    """One boolean expression that holds where every rule of the table does."""
    bounds = [F.col(name) >= least for name, least, _ in rules if least is not None]
    bounds += [F.col(name) <= most for name, _, most in rules if most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def apply_rules(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``docs.doc_id``, the measures, ``base_failed`` and ``kept`` for every row.

    Null and empty texts have no words and fail.  Columns of ``docs`` other than
    ``doc_id`` and ``text`` are ignored; repeated rows get equal results.
    """
    base = passes(tuple(r for r in rules if r[0] in BASE))
    return measures(docs.select("doc_id", "text")).drop("text").withColumns({"base_failed": ~base, "kept": passes(rules)})
