"""Quality rules for texts, applied as a cascade that stops at the first failure.

The order of the rules is estimated on a sample: rules that reject many texts
per second of work come first. The order changes what a text costs and which
rule is named for it, never whether it is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import let, words_of
from salesmart.session import materialize

#: Words in a window; a window found twice or more in a text counts as repeated.
WINDOW = 5
SYMBOLS = "[^#*$%&|<>]+"


def text_lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(text_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more in the text.

    Windows are compared by a 64-bit hash. Sorted by hash, repeated windows
    are neighbours; back in text order, each covers the words up to the next.
    """
    def covered(starts: Column) -> Column:
        gap = lambda start, i: F.least(F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW)), F.lit(WINDOW))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1).h == x.h) | (F.get(s, i + 1).h == x.h))
        starts = F.sort_array(F.transform(let(pairs, same), lambda x: x.i))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(starts, covered))

    window = lambda h: lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))
    counted = lambda h: F.when(
        F.size(h) > WINDOW, let(F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), window(h)), repeats)).otherwise(0)
    return let(F.transform(words, lambda w: F.xxhash64(w)), counted).cast("long")


@dataclass(frozen=True)
class Rule:
    """``rejects`` says from the text (never null) whether the rule fails it."""

    name: str
    rejects: Callable[[Column], Column]


def _few_words(text: Column) -> Column:
    return F.size(words_of(text)) < 10


def _repetitive(text: Column) -> Column:
    return let(words_of(text), lambda w: 100 * repeated_words(w) > 20 * F.size(w))


def _many_symbols(text: Column) -> Column:
    """More than one symbol for every five words."""
    return 5 * symbols(text) > F.size(words_of(text))


def _duplicate_lines(text: Column) -> Column:
    """Over half of the lines repeat an earlier line."""
    return let(text_lines(text), lambda x: 2 * (F.size(x) - F.size(F.array_distinct(x))) > F.size(x))


def _word_length(text: Column) -> Column:
    """A mean word of under 2 or over 20 characters."""
    return let(words_of(text), lambda w: ~F.length(F.array_join(w, "")).between(2 * F.size(w), 20 * F.size(w)))


FEW_WORDS = Rule("few_words", _few_words)
REPETITIVE = Rule("repetitive", _repetitive)
MORE_RULES = (
    Rule("many_symbols", _many_symbols), Rule("duplicate_lines", _duplicate_lines), Rule("word_length", _word_length))
RULES = (FEW_WORDS, REPETITIVE, *MORE_RULES)


def _whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000, seed: int = 42) -> list[Rule]:
    """The rules by texts rejected per second, measured on about
    ``sample_rows`` texts; rules that reject none there follow by cost.

    A rule's cost is its best time of several passes over the sample, less that
    of a pass that only reads the texts, so planning and compiling don't count.
    """
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_rows / max(rows, 1)), seed)
    sample = materialize(sample.repartition(4), "rule-sample")

    def timed(found: Column) -> tuple[int, float]:
        counted, times = sample.agg(F.count_if(found)), []
        for _ in range(4):  # the first one compiles
            began = time.perf_counter()
            rejected = counted.first()[0]
            times.append(time.perf_counter() - began)
        return rejected, min(times[1:])

    reading = timed(F.length("text") < 0)[1]
    worth = []
    for place, rule in enumerate(rules):
        rejected, took = timed(rule.rejects(_whole(F.col("text"))))
        cost = max(took - reading, 1e-3)
        worth.append((-rejected / cost, cost, place))
    return [rules[place] for _, _, place in sorted(worth)]


def failed_rule(text: Column, rules: list[Rule]) -> Column:
    """The name of the first rule that fails a text, null if none does. Later
    rules are not computed for a text that an earlier one has failed."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(_whole(text)), F.lit(rule.name)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rule``: null for texts that pass every rule.

    A null text counts as empty and fails for its lack of words. Repeated
    rows are judged alike; an empty table stays empty; an input column named
    ``failed_rule`` is replaced.
    """
    return docs.withColumn("failed_rule", failed_rule(F.col("text"), order_rules(docs, rules)))


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text: n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words, all 0 for a null text."""
    text = _whole(F.col("text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    of_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    found = docs.drop(*names).withColumns({
        "_words": of_words, "n_symbols": symbols(text), "n_dup_lines": duplicate_lines(text)})
    return found.select(
        *(c for c in docs.columns if c not in names),
        "_words.n_words", "_words.word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words")
