"""Quality rules for text, as one Spark projection.

A table of thresholds over length, symbol, stop-word and line ratios is
compiled into column expressions.  Nothing leaves the JVM: no user functions,
no shuffle, and each document is judged from its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
#: Mark-up and table characters that prose rarely has.
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on are this an or from at "
    "der die das und ist von zu den mit des dem ein eine im nicht auf für sich als "
    "le la les de des et un une du en est que qui dans pour par sur au ou "
    "el los las y del una es por con para se lo su al como"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")


#: Ratios are per word, or per line that has a word.
RULES = (
    Rule("word_count", "n_words", low=50),
    Rule("repeated_words", "repeat_word_ratio", high=0.5),
    Rule("word_length", "mean_word_length", low=3, high=10),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("shouting", "exclamation_ratio", high=0.3),
    Rule("stop_words", "stop_word_ratio", low=0.01),
    Rule("repeated_lines", "dup_line_ratio", high=0.3),
    Rule("bullets", "bullet_line_ratio", high=0.9),
    Rule("cut_lines", "ellipsis_line_ratio", high=0.3),
)
#: The rules every document must pass whatever thresholds a caller chooses.
BASE_RULES = ("word_count", "repeated_words")


def quality_measures(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Counts and ratios of each whole text, one row per input row.

    A null text counts as empty: no words, every count and ratio 0.  Columns
    of ``docs`` other than the two named are not read, so their names cannot
    clash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(
        F.col(id_col).alias("doc_id"),
        _without(text, SPACES).alias("_solid"),
        F.array_remove(F.split(_replace_each(text, SPACES[1:], " "), " "), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(_without(line, SPACES)) > 0).alias("_lines"),
    )
    windows = parts.withColumn("_windows", _three_word_windows("_words"))
    counts = windows.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length("_solid").cast("long").alias("word_chars"),
        _count_of("_solid", SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _words_in_repeated_windows("_windows").cast("long").alias("n_repeat_words"),
        _count_of("_solid", "!").alias("n_exclamations"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("_lines").alias("n_lines"),
        F.size(F.filter("_lines", lambda s: F.ltrim(s).rlike(r"^[-*•]"))).alias("n_bullet_lines"),
        F.size(F.filter("_lines", lambda s: F.rtrim(s).rlike(r"(\.\.\.|…)$"))).alias("n_cut_lines"),
    )
    return counts.withColumns({
        "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
        "mean_word_length": _ratio("word_chars", "n_words"),
        "symbol_ratio": _ratio("n_symbols", "n_words"),
        "exclamation_ratio": _ratio("n_exclamations", "n_words"),
        "stop_word_ratio": _ratio("n_stop_words", "n_words"),
        "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": _ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": _ratio("n_cut_lines", "n_lines"),
    })


def apply_rules(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``failed_rules`` (names, in table order), ``base_failed`` and ``kept``."""
    names = F.filter(
        F.array(*[F.when(~_passes(rule), F.lit(rule.name)) for rule in rules]),
        lambda name: name.isNotNull(),
    )
    base = [rule for rule in RULES if rule.name in BASE_RULES]
    base_failed = ~(_passes(base[0]) & _passes(base[1]))
    return measures.withColumns({"failed_rules": names, "base_failed": base_failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                     id_col: str = "doc_id") -> DataFrame:
    """Measures and verdict of each document; see the two steps above."""
    return apply_rules(quality_measures(docs, text_col, id_col), rules)


def _passes(rule: Rule) -> Column:
    return F.col(rule.measure).between(F.lit(rule.low), F.lit(rule.high))


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def _count_of(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(_without(F.col(text), characters))).cast("long")


def _without(text: Column, characters: str) -> Column:
    return _replace_each(text, characters, "")


def _replace_each(text: Column, characters: str, by: str) -> Column:
    """Plain replacements: each is a byte search, far cheaper than a pattern."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def _three_word_windows(words: str) -> Column:
    """(hash, position) of each window of three words, sorted by hash."""
    size = F.size(words)
    window = F.transform(
        F.sequence(F.lit(0), size - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
            i.alias("i"),
        ),
    )
    return F.when(size >= 3, F.sort_array(window))


def _words_in_repeated_windows(windows: str) -> Column:
    """Distinct word positions that lie in a window found twice or more."""
    repeated = F.filter(
        windows,
        lambda w, k: (F.get(F.col(windows), k - 1)["h"] == w["h"])
        | (F.get(F.col(windows), k + 1)["h"] == w["h"]),
    )
    first = F.transform(repeated, lambda w: w["i"])
    covered = F.concat(first, F.transform(first, lambda i: i + 1), F.transform(first, lambda i: i + 2))
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
