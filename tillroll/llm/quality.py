"""Quality rules as a short-circuit cascade.

Each rule is a Spark expression over measures of the text that is true for text to reject.
``plan_cascade`` times the rules on a bounded sample of rows and orders them by rejected share
per second, so that cheap rules that reject much run first; ``first_failure`` then evaluates
them as one ``CASE WHEN``, which stops at the first rule that fires and computes no measure
before a rule needs it. The order changes only the cost and which rule is named, never whether
a document is kept.

NULL text counts as text without words and is rejected for having too few.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import let, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def n_words(text: Column, words: Column) -> Column:
    return F.size(words).cast("long")


def word_chars(text: Column, words: Column) -> Column:
    """Code points in words."""
    return F.char_length(F.array_join(words, "")).cast("long")


def n_symbols(text: Column, words: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def n_dup_lines(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(text: Column, words: Column) -> Column:
    """Words in three-word windows that occur at least twice in the text.

    Equal windows are brought together by sorting structs of hash and position; texts without a
    repeat, by far the most, stop at the comparison of sizes."""
    last = F.size(words) - 3
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = let(placed, lambda p: F.filter(p, lambda v, j: (
            (v["hash"] == F.get(p, j - 1)["hash"]) | (v["hash"] == F.get(p, j + 1)["hash"]))))
        spans = F.transform(repeated, lambda v: F.array(v["at"], v["at"] + 1, v["at"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    return F.coalesce(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)).cast("long")


def _from_text(text: Column, words: Column) -> Callable[[str], Column]:
    return lambda name: globals()[name](text, words)


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function from a measure's name to its column, and the text; it
    returns a column that is true for text to reject."""

    name: str
    rejects: Callable[[Callable[[str], Column], Column], Column]


BASE_RULES = [
    Rule("few_words", lambda m, text: m("n_words") < 50),
    Rule("repeated_text", lambda m, text: 100 * m("n_repeat_words") > 50 * m("n_words")),
]
# Markup and table remains, repeated lines, shouting (mostly runs of capital letters).
NOISE_RULES = [
    Rule("symbols", lambda m, text: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m, text: 2 * m("n_dup_lines") > F.size(F.split(text, "\n"))),
    Rule("shouting", lambda m, text: 20 * F.regexp_count(text, F.lit("\\p{Lu}\\p{Lu}")) > 3 * F.char_length(text)),
]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES``: numbers of words, of code points in words, of symbols
    (``#*$%&|<>``), of repeated lines, and of words in repeated three-word windows. Columns of
    these names are replaced."""
    measured = let(words(F.col(text)), lambda w: F.struct(*[
        _from_text(F.col(text), w)(name).alias(name) for name in MEASURES]))
    return docs.withColumn("_q_measures", measured).withColumns(
        {name: F.col("_q_measures")[name] for name in MEASURES}).drop("_q_measures")


def plan_cascade(docs: DataFrame, rules: list[Rule], measure: Callable[[str], Column] | None = None,
                 text: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """``rules`` ordered by rejected share per second, measured on at most ``sample_rows`` rows.
    ``measure`` gives columns that exist already; without it measures come from the text."""
    sample = docs.limit(sample_rows).cache()
    try:
        def trial(rejects: Column) -> tuple[float, float]:
            start = time.perf_counter()
            share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int"))).first()[0] or 0.0
            return time.perf_counter() - start, share

        trial(F.lit(False))  # fills the cache
        floor, _ = trial(F.lit(False))
        ranked = []
        for place, rule in enumerate(rules):
            took, share = trial(_rejects(rule, F.col(text), measure))
            ranked.append((-share / max(took - floor, 1e-3), place))
        return [rules[place] for _, place in sorted(ranked)]
    finally:
        sample.unpersist()


def _rejects(rule: Rule, text: Column, measure: Callable[[str], Column] | None) -> Column:
    if measure:
        return rule.rejects(measure, text)
    return let(words(text), lambda w: rule.rejects(_from_text(text, w), text))


def first_failure(rules: list[Rule], text: Column, measure: Callable[[str], Column] | None = None) -> Column:
    """Name of the first rule of the cascade that rejects the text, NULL if none does."""
    def chain(m: Callable[[str], Column]) -> Column:
        out = F.lit(None).cast("string")
        for rule in reversed(rules):
            out = F.when(rule.rejects(m, text), F.lit(rule.name)).otherwise(out)
        return out

    return chain(measure) if measure else let(words(text), lambda w: chain(_from_text(text, w)))


def judge(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Add the measures, ``base_failed`` (a base rule rejects) and ``kept`` (no rule does)."""
    measured = with_measures(docs, text)
    base = first_failure(BASE_RULES, F.col(text), F.col)
    # The measures are wanted anyway; what the cascade saves is the work of the other rules.
    noise = plan_cascade(docs, NOISE_RULES, text=text, sample_rows=sample_rows)
    return measured.withColumns({
        "base_failed": base.isNotNull(),
        "kept": first_failure([*BASE_RULES, *noise], F.col(text), F.col).isNull()})


def keep_good(docs: DataFrame, text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """The rows of ``docs`` that no rule rejects."""
    rules = plan_cascade(docs, [*BASE_RULES, *NOISE_RULES], text=text, sample_rows=sample_rows)
    return docs.filter(first_failure(rules, F.col(text)).isNull())
