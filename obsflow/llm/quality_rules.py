"""Rule-based document quality, evaluated in one projection of built-in functions.

A rule is a row of :data:`RULES`: a measure and the range it must stay in.
Measures are Spark expressions over the whole text, so the rules run inside
one scan without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, German, French, Spanish and Portuguese.
STOP_WORDS = (
    "the be to of and that have with in is it for on as was are "
    "der die das und ist von zu mit den ein "
    "le la les de et un une des en que est pour "
    "el los las y del se con por para "
    "o os um uma da do em"
).split()


class Rule(NamedTuple):
    """Keep a document only while ``low <= measure <= high``."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("words", "n_words", 10, float("inf")),
    Rule("word_length", "mean_word_length", 2, 14),
    Rule("symbols", "symbols_per_word", 0, 0.2),
    Rule("shouting", "capital_share", 0, 0.4),
    Rule("stop_words", "stop_word_share", 0.02, 1),
    Rule("repeated_lines", "dup_line_share", 0, 0.3),
    Rule("repeated_words", "repeat_word_share", 0, 0.2),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in ``words``.

    Windows are compared by a 64-bit fingerprint.  Equal windows become
    neighbours when sorted; the words they cover are counted once each by
    walking their positions in order.
    """
    # One number per word first, so that a window hashes five numbers.
    numbers = F.transform(words, lambda w: F.xxhash64(w))

    def windows(n: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(n) - WINDOW),
            lambda i: F.xxhash64(*[F.get(n, i + k) for k in range(WINDOW)]),
        )

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(
            F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        )

        def positions(s: Column) -> Column:
            twin = F.filter(
                s,
                lambda x, i: (F.get(s, i - 1)["key"] == x["key"]).eqNullSafe(True)
                | (F.get(s, i + 1)["key"] == x["key"]).eqNullSafe(True),
            )
            return F.sort_array(F.transform(twin, lambda x: x["at"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            _let(ordered, positions),
            start,
            lambda acc, at: F.struct(
                (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")
            ),
            lambda acc: acc["n"],
        )

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))

    return F.when(
        F.size(words) > WINDOW, _let(_let(numbers, windows), count)
    ).otherwise(0).cast("long")


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to.

    Words are runs of characters other than ASCII white space.  A null text
    measures as an empty one: all counts are zero and so are the ratios.
    Columns of ``documents`` with the name of a measure are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.rlike(x, F.lit("[^ \\t-\\r]")))
    words = F.filter(F.split(value, "[ \\t-\\r]+"), lambda w: w != "")
    split = documents.withColumns({"_words": words, "_lines": lines})
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_words")),
            "_capitals": F.regexp_count(value, F.lit("[A-Z]")),
            "_stops": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        }
    )
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    per_char = F.greatest(F.col("word_chars"), F.lit(1))
    return counted.withColumns(
        {
            "mean_word_length": F.col("word_chars") / per_word,
            "symbols_per_word": F.col("n_symbols") / per_word,
            "capital_share": F.col("_capitals") / per_char,
            "stop_word_share": F.col("_stops") / per_word,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_word_share": F.col("n_repeat_words") / per_word,
        }
    ).drop("_words", "_lines", "_capitals", "_stops")


def failed_rules(rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a measured document breaks."""
    broken = [
        F.when((F.col(r.measure) < r.low) | (F.col(r.measure) > r.high), F.lit(r.name)) for r in rules
    ]
    return F.array_compact(F.array(*broken))


def apply_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Measure every document and list the rules it breaks in ``failed_rules``."""
    return measure(documents, text).withColumn("failed_rules", failed_rules(rules))
