"""Quality rules whose cutoffs are chosen under a guaranteed rate of false rejection.

Every document is measured once. In each stratum (language), a third of the good
labelled documents and all poor ones set an order in which the cutoffs of all
rules are tightened, one step at a time. The other good documents act as a
holdout: step by step, an exact binomial test decides whether the rules together
reject less than the allowed share of good documents, up to the first failure.
As the order is fixed before the tests, each has the full error level of its
stratum; the level is only divided by the number of strata with labels. A
stratum with too few labels to prove anything keeps all documents that pass the
fixed base rules.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsync.llm.frames import map_values, stored

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
            "n_repeat_words": "bigint", "n_lines": "bigint", "n_upper_words": "bigint"}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    ids = dict(zip(dict.fromkeys(words), itertools.count()))
    codes = np.fromiter(map(ids.__getitem__, words), np.int64, n)
    pairs, size = codes[:-1] * len(ids) + codes[1:], len(ids)
    if size >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * size + codes[2:]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    hit = np.zeros(n, bool)
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    for shift in range(3):
        hit[twice + shift] = True
    return int(hit.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; a null text has no words."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), sum(map(bytes.isupper, words)))


@dataclass(frozen=True)
class Rule:
    """Reject documents whose ``value`` exceeds a cutoff chosen among ``cutoffs``."""

    name: str
    value: str
    cutoffs: tuple[float, ...]


SHARES = tuple(round(0.02 * 1.22 ** k, 4) for k in range(20))
RULES = (
    Rule("symbols", "n_symbols / greatest(n_words, 1)", SHARES),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", SHARES),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", SHARES),
    Rule("upper_case", "n_upper_words / greatest(n_words, 1)", SHARES),
)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), as a regularized incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_fraction(b, a, p)
    return _beta_fraction(a, b, x)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """I_x(a, b) by its continued fraction, evaluated from the front (modified Lentz)."""
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    c, d = 1.0, 1 / max(1 - (a + b) * x / (a + 1), tiny)
    result = d
    for m in itertools.count(1):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 + term * d
            c = 1 + term / c
            d = 1 / (d if abs(d) > tiny else tiny)
            c = c if abs(c) > tiny else tiny
            result *= c * d
        if abs(c * d - 1) < 1e-12 or m > 100_000:
            return front * result


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly made of repeated word triples."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def tightening_order(levels: np.ndarray, poor: np.ndarray, good: np.ndarray, steps: list[int],
                     max_false_rejection: float) -> list[tuple[int, ...]]:
    """Cutoffs of all rules, from none to the tightest worth a test, each one step tighter than the last.

    Row i of ``levels`` says how many cutoffs of each rule a kind of document
    exceeds; ``poor[i]`` and ``good[i]`` count such documents. A cutoff is given
    by its place in the rule, the rule's number of cutoffs meaning none.
    """
    now, order = list(steps), [tuple(steps)]
    left = np.ones(len(levels), bool)
    while True:
        best = (0.0, 0, 0)
        lost = good[~left].sum()
        for rule in range(len(steps)):
            for at in range(now[rule] - 1, -1, -1):
                hit = left & (levels[:, rule] > at)
                more = good[hit].sum()
                if lost + more > max_false_rejection * good.sum():
                    break
                gain = poor[hit].sum() / max(poor.sum(), 1) - more / max(good.sum(), 1)
                if gain > best[0]:
                    best = (gain, rule, at)
        gain, rule, at = best
        if not gain:
            return order
        while now[rule] > at:
            now[rule] -= 1
            order.append(tuple(now))
        left &= levels[:, rule] <= at


def choose_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str, rules: tuple[Rule, ...] = RULES,
                   max_false_rejection: float = 0.05, error_level: float = 0.05) -> DataFrame:
    """Certified cutoffs: one row per stratum with labels, with a nullable column per rule.

    ``labels`` has doc_id and quality (1 good, 0 poor; nulls are ignored). The
    allowance holds for all rules together, as a document falls if any rule
    rejects it. Of the certified steps, the one that separates poor from good
    documents best is taken, the mildest on a tie.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    level = lambda rule: " + ".join(f"int({rule.value} > {cutoff})" for cutoff in rule.cutoffs)
    cells = stored(measures.where(~base_failed()).join(known, "doc_id")
                   .groupBy(stratum, *(F.expr(level(rule)).alias(f"{rule.name}_level") for rule in rules))
                   .agg(F.count_if(F.expr("quality = 0")).alias("poor"),
                        F.count_if(F.expr("quality = 1 and pmod(xxhash64(doc_id), 3) = 0")).alias("guiding"),
                        F.count_if(F.expr("quality = 1 and pmod(xxhash64(doc_id), 3) > 0")).alias("proving")), "cells")
    strata = cells.where("proving > 0").select(stratum).distinct().count()

    def certify(frame):
        levels = frame[[f"{rule.name}_level" for rule in rules]].to_numpy()
        poor, guiding, proving = (frame[name].to_numpy() for name in ("poor", "guiding", "proving"))
        none = [len(rule.cutoffs) for rule in rules]
        best, chosen = 0.0, none
        for cutoffs in tightening_order(levels, poor, guiding, none, max_false_rejection):
            hit = (levels > np.array(cutoffs)).any(axis=1)
            if not proving.sum() or binomial_tail(int(proving[hit].sum()), int(proving.sum()), max_false_rejection) > error_level / strata:
                break
            good = guiding + proving
            gain = poor[hit].sum() / max(poor.sum(), 1) - good[hit].sum() / good.sum()
            if gain > best:
                best, chosen = gain, cutoffs
        result = frame[[stratum]].head(1).copy()
        for rule, at in zip(rules, chosen):
            result[rule.name] = rule.cutoffs[at] if at < len(rule.cutoffs) else np.nan
        return result

    kind = measures.schema[stratum].dataType.simpleString()
    return cells.groupBy(stratum).applyInPandas(certify, f"`{stratum}` {kind}, " + ", ".join(f"{r.name} double" for r in rules))


def with_verdict(measures: DataFrame, cutoffs: DataFrame, stratum: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Add base_failed and kept to measured rows."""
    rejected = " or ".join(f"coalesce({rule.value} > {rule.name}, false)" for rule in rules)
    return (measures.join(cutoffs.withColumnRenamed(stratum, "judged_stratum"),
                          F.col(stratum).eqNullSafe(F.col("judged_stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~(F.col("base_failed") | F.expr(rejected)))
            .drop("judged_stratum", *(rule.name for rule in rules)))


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang",
          rules: tuple[Rule, ...] = RULES, **risk: float) -> DataFrame:
    """One row per document: doc_id, stratum, its measures, base_failed and kept.

    Null texts count as empty and fail the base rules; a null stratum is a
    stratum of its own; repeated rows are judged alike; an empty table gives an
    empty result. Columns other than doc_id, text and the stratum are ignored.
    """
    measures = stored(map_values(documents.select("doc_id", stratum, "text"), "text", lambda: measure, MEASURES), "quality")
    cutoffs = stored(choose_cutoffs(measures, labels, stratum, rules, **risk), "cutoffs")
    return with_verdict(measures, cutoffs, stratum, rules)


def keep_good(documents: DataFrame, labels: DataFrame, stratum: str = "lang",
              rules: tuple[Rule, ...] = RULES, **risk: float) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    Texts are measured twice, once to choose the cutoffs and once to apply
    them, which is cheaper than to send every text through a join.
    """
    narrow = documents.select("doc_id", stratum, "text")
    measures = stored(map_values(narrow, "text", lambda: measure, MEASURES), "quality")
    cutoffs = stored(choose_cutoffs(measures, labels, stratum, rules, **risk), "cutoffs")
    rows = documents.select(F.struct("*").alias("document"), stratum, "text")
    return (with_verdict(map_values(rows, "text", lambda: measure, MEASURES), cutoffs, stratum, rules)
            .where("kept").select("document.*"))
