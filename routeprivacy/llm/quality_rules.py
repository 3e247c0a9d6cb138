"""Quality rules: simple rules vote on every text, and their votes are weighed by how often each is right."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.columns import SPACE_GAP, bind, saved, text_of, words

FEWEST_WORDS = 50
SYMBOLS = r"[^#*$%&|<>]+"
# What each rule measures; up to the first bound it votes good, above the second bad.  Without a first bound it
# only ever votes bad, as most texts are free of that fault, good or not.
RULES = {
    "length": ("50 / n_words", 0.7, 1.0),
    "repeats": ("n_repeat_words / n_words", 0.1, 0.3),
    "symbols": ("n_symbols / n_words", None, 0.15),
    "copied_lines": ("n_dup_lines / greatest(n_lines, 1)", None, 0.3),
    "long_words": ("word_chars / n_words", None, 12.0),
    "shouting": ("n_capitals / word_chars", None, 0.4),
}
LEAST_POSTERIOR = 0.5
# Texts expected to be good before any vote.  It is given, not estimated: votes alone cannot tell it from rule accuracy.
GOOD_SHARE = 0.8
# Belief before any data: how often a rule votes bad on good texts and on bad ones.  It weighs as much as all votes
# together; without it, rules whose faults never meet in one text could not tell a bad text from a harsh rule.
BLAME = (0.01, 0.4)


def _repeated_words(ws: Column) -> Column:
    """Words inside three-word windows that stand twice or more in ``ws``."""

    def count(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
            zero = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(
                F.sort_array(F.transform(same, lambda x: x["i"])),
                zero,
                lambda so_far, i: F.struct(
                    i.alias("last"), (so_far["n"] + F.least(F.lit(3), i - so_far["last"])).alias("n")
                ),
                lambda so_far: so_far["n"],
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            bind(marked, repeated)
        )

    firsts = F.slice(ws, F.lit(1), F.greatest(F.size(ws) - 2, F.lit(0)))
    return bind(F.transform(firsts, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))), count)


def text_measures(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text), the counts that rules judge by.  Null text has no words."""
    text = F.col("text")

    def by_words(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            _repeated_words(ws).alias("n_repeat_words"),
        )

    def by_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return documents.select("doc_id", text_of("text").alias("text")).select(
        "doc_id",
        bind(words(text, SPACE_GAP), by_words).alias("w"),
        bind(lines, by_lines).alias("l"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
    ).select("doc_id", "w.*", "l.*", "n_symbols", "n_capitals")


def votes() -> Column:
    """One vote per rule: 1 good, -1 bad, 0 none; a text without words gets no votes."""

    def vote(share: str, good: float | None, bad: float) -> Column:
        value = F.expr(share)
        fine = F.lit(False) if good is None else value <= good
        return F.when(F.col("n_words") == 0, 0).when(value > bad, -1).when(fine, 1).otherwise(0)

    return F.array(*(vote(*rule) for rule in RULES.values()))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the log-odds that a text is good before any vote, and per rule what a
    good vote adds and what a bad vote takes away.  Rules are taken as independent
    given the text's quality.  A good vote never counts against a text nor a bad
    one for it; an abstention counts for nothing.
    """
    prior = math.log(GOOD_SHARE / (1 - GOOD_SHARE))
    # Per rule, the chance of a bad vote on good and on bad texts.
    blame = [BLAME] * len(RULES)

    def weights() -> list[tuple[float, float]]:
        return [(max(0.0, math.log((1 - g) / (1 - b))), min(0.0, math.log(g / b))) for g, b in blame]

    for _ in range(rounds):
        gain = weights()
        texts, bad_votes = [0.0, 0.0], [[0.0, 0.0] for _ in RULES]
        for pattern, n in patterns:
            odds = prior + sum(gain[k][v < 0] for k, v in enumerate(pattern) if v)
            good = 1 / (1 + math.exp(-odds))
            for side, part in enumerate((n * good, n * (1 - good))):
                texts[side] += part
                for k, v in enumerate(pattern):
                    bad_votes[k][side] += part * (v < 0)
        blame = [
            tuple((seen / n if n else belief) / 2 + belief / 2 for seen, n, belief in zip(s, texts, BLAME, strict=True))
            for s in bad_votes
        ]
    return prior, weights()


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measures, votes, posterior quality and verdict for every row of ``documents`` (doc_id, text).

    Rule accuracies are estimated from the votes on all rows: texts are counted
    per vote pattern, of which there are at most 3 to the number of rules.

    ``base_failed`` marks texts under 50 words and texts that are half repeats or more;
    they are never kept.  Null and empty texts fail.  Repeated rows are judged
    alike and each counts; an empty table gives no rows.
    """
    measured = saved(text_measures(documents).withColumn("votes", votes()), "text_measures")
    patterns = [(tuple(r["votes"]), r["count"]) for r in measured.groupBy("votes").count().collect()]
    prior, weights = fit_votes(patterns)
    odds = F.lit(prior)
    for k, (gain, loss) in enumerate(weights):
        vote = F.get("votes", F.lit(k))
        odds = odds + F.when(vote > 0, gain).when(vote < 0, loss).otherwise(0.0)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("posterior", 1 / (1 + F.exp(-odds))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("posterior") >= LEAST_POSTERIOR)).alias("kept"),
        "posterior",
    )
