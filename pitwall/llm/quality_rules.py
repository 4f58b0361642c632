"""Learn readable quality rules from labelled documents and apply them as one expression.

Texts are described by counts of words, symbols and repetition.  Sequential covering grows
a conjunction of thresholds that singles out bad documents, prunes it on documents held
out for that, keeps it if it is precise enough there, and goes on with what it leaves.  The
ordered list of rules becomes a conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import bind
from pitwall.llm.stored import stored

#: Labelled documents that the rules are learned from, chosen by a hash of their id.
SAMPLE = 20_000
#: Share of documents caught by a rule that must be bad, on the held-out part.
PRECISION = 0.98
#: Bad documents that a rule must catch there.
SUPPORT = 5

#: A text fails outright with fewer words, or with a greater percentage of repeated ones.
LEAST_WORDS = 20
MOST_REPEATED = 30

WINDOW = 8

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "[#*$%&|<>]"

#: What the thresholds of the rules apply to, worked out of the counts.
MEASURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
}


@dataclass(frozen=True)
class Condition:
    """A threshold that a measure must lie below or reach."""

    measure: str
    least: bool
    value: float

    def holds(self, column: np.ndarray) -> np.ndarray:
        return column >= self.value if self.least else column < self.value

    def expression(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure >= self.value if self.least else measure < self.value


def _repeated(words: Column) -> Column:
    """Words in runs of ``WINDOW`` words that occur twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def again(run: Column) -> Column:
        ordered = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(ordered, lambda o: F.filter(o, lambda x, k: (F.get(o, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(o, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))))
        return bind(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    counted = bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), again(r)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use to every document; a null text has none of anything.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in runs of eight that occur at least twice.  Existing columns of
    these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, _SPACE), "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated(w).cast("long").alias("n_repeat_words")))
    return (docs.withColumn("n_symbols", F.regexp_count(body, F.lit(_SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumns({name: counts[name] for name in ("n_words", "word_chars", "n_repeat_words")}))


def _purity(bad: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The share of bad rows, held towards a half while there are few (Laplace)."""
    return (bad + 1) / (rows + 2)


def _grown(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the threshold that leaves the purest rows until only bad rows are left."""
    inside, rule = np.ones(bad.size, bool), []
    while (inside & ~bad).any() and len(rule) < 2 * len(rows):
        best = (float(_purity(bad[inside].sum(), inside.sum())), None)
        for name, column in rows.items():
            values, at = np.unique(column[inside], return_inverse=True)
            below_bad = np.cumsum(np.bincount(at, bad[inside], values.size))
            below = np.cumsum(np.bincount(at, minlength=values.size))
            above_bad, above = below_bad[-1] - below_bad, below[-1] - below
            for least, hit, caught in ((False, below_bad[:-1], below[:-1]), (True, above_bad[:-1], above[:-1])):
                purity = _purity(hit, caught)
                if purity.size and purity.max() > best[0] + 1e-9:
                    k = int(purity.argmax())
                    best = (float(purity[k]), Condition(name, least, float((values[k] + values[k + 1]) / 2)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(rows[best[1].measure])
    return rule


def _caught(rule: list[Condition], rows: dict[str, np.ndarray], size: int) -> np.ndarray:
    inside = np.ones(size, bool)
    for condition in rule:
        inside &= condition.holds(rows[condition.measure])
    return inside


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION,
                support: int = SUPPORT) -> list[list[Condition]]:
    """An ordered list of rules, each a conjunction of thresholds that bad documents meet.

    Every third row prunes and judges rules, the others grow them.  No bad rows, or none that
    can be told apart, give an empty list.
    """
    held = np.arange(bad.size) % 3 == 2
    rules = []
    while True:
        grow, judge = ({k: v[part] for k, v in rows.items()} for part in (~held, held))
        if not bad[~held].any():
            return rules
        rule = _grown(grow, bad[~held])
        choices = []
        for length in range(1, len(rule) + 1):
            caught = _caught(rule[:length], judge, int(held.sum()))
            hit = int((caught & bad[held]).sum())
            choices.append((hit / max(1, int(caught.sum())), hit, -length))
        if not choices:
            return rules
        share, hit, shorter = max(choices)
        if hit < support or share < precision:
            return rules
        rule = rule[:-shorter]
        rules.append(rule)
        left = ~_caught(rule, rows, bad.size)
        rows, bad, held = {k: v[left] for k, v in rows.items()}, bad[left], held[left]


def fit_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "quality") -> list[list[Condition]]:
    """Learn rules from documents whose label is 0 (bad) or 1 (good).

    At most ``SAMPLE`` labels are used.  Documents without a word or a label teach nothing.
    """
    sample = (labels.where(F.col(good).isNotNull()).select(F.col(doc_id).alias("labelled"), F.col(good).cast("int").alias("good"))
              .orderBy(F.xxhash64("labelled"), "labelled", "good").limit(SAMPLE))
    # Stored first, so that only the sampled texts are counted.
    known = stored(docs.select(F.col(doc_id).alias("labelled"), F.col(text).alias("text")).join(F.broadcast(sample), "labelled"), "labelled-texts")
    measured = with_counts(known).where("n_words > 0").select(
        "good", F.xxhash64("labelled").alias("order"), *[F.expr(measure).cast("double").alias(name) for name, measure in MEASURES.items()])
    found = sorted(measured.collect(), key=lambda r: tuple(r)[1:])
    return learn_rules({name: np.array([r[name] for r in found], float) for name in MEASURES}, np.array([r["good"] == 0 for r in found], bool))


def failed_limits() -> Column:
    """True for documents that are too short or repeat too much, over the columns of ``with_counts``."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def accepted(rules: list[list[Condition]]) -> Column:
    """True for documents within the limits that no rule catches, over the columns of ``with_counts``."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met &= condition.expression()
        verdict = F.when(met, False).otherwise(verdict)
    return F.when(failed_limits(), False).otherwise(verdict)


def judged(docs: DataFrame, rules: list[list[Condition]], text: str = "text") -> DataFrame:
    """Keep the documents within the limits that no rule catches, with all their columns.

    A null or empty text is too short; repeated rows are judged alike.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("body"))
    return with_counts(rows, "body").where(accepted(rules)).select("row.*")
