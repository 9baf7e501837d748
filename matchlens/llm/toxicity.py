"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become labels: insult, threat, target, negation, reported speech, or other.
Small transducers each rewrite one thing (a denied insult, quoted speech) and the
last one weighs what is left; composed, they read a clause in one go. The insults
and their weights are learned from labelled documents, as whole words and as word
beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Words that set the frame of a clause, in English, French, Spanish and German.
TARGETS = "you your yours they them he she him her tu vous toi te usted ustedes ellos du ihr dich euch sie".split()
NEGATIONS = "not never no isn't aren't wasn't ne pas jamais no nunca tampoco nicht nie kein keine".split()
REPORTS = "said says wrote quoted called claimed dit écrit dijo escribió sagte schrieb".split()
THREATS = "kill hurt destroy beat shoot stab tuer frapper matar golpear töten schlagen".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNRo"
#: What rewriting makes of insults and threats: denied, and reported.
DENIED, REPORTED = "dr"
LABELS = {**dict.fromkeys(TARGETS, TARGET), **dict.fromkeys(NEGATIONS, NEGATION),
          **dict.fromkeys(REPORTS, REPORT), **dict.fromkeys(THREATS, THREAT)}
INPUTS = [INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER]
CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[\w']+")

#: State and label lead to a state, an output label and a weight.
Transducer = dict[tuple[int, str], tuple[int, str, float]]


def transducer(states: int, arcs: Transducer, labels: list[str]) -> Transducer:
    """Complete a table: labels without an arc pass unchanged, weigh nothing and lead back to state 0."""
    return {(s, x): arcs.get((s, x), (0, x, 0.0)) for s in range(states) for x in labels}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that feeds the first's output to the second; weights add up."""
    width = 1 + max(s for s, _ in second)
    found = {}
    for (s, x), (to, out, weight) in first.items():
        for t in range(width):
            then, final, more = second[t, out]
            found[s * width + t, x] = (to * width + then, final, weight + more)
    return found


def grammar() -> Transducer:
    """Negation, then reported speech, then the weights of what a clause says to whom."""
    denied = transducer(3, {
        (0, NEGATION): (1, NEGATION, 0.0), (1, NEGATION): (1, NEGATION, 0.0), (2, NEGATION): (1, NEGATION, 0.0),
        (1, OTHER): (2, OTHER, 0.0), (1, INSULT): (0, DENIED, 0.0), (2, INSULT): (0, DENIED, 0.0),
        (1, THREAT): (0, DENIED, 0.0), (2, THREAT): (0, DENIED, 0.0)}, INPUTS)
    labels = [*INPUTS, DENIED]
    reported = transducer(2, {**{(1, x): (1, x, 0.0) for x in labels}, (0, REPORT): (1, REPORT, 0.0),
                              (1, INSULT): (1, REPORTED, 0.0), (1, THREAT): (1, REPORTED, 0.0)}, labels)
    labels = [*labels, REPORTED]
    # State 1: a target was named before; state 2: a threat waits for its target.
    weighed = transducer(3, {
        **{(1, x): (1, x, 0.0) for x in labels}, **{(2, x): (2, x, 0.0) for x in labels},
        **{(s, DENIED): (s, DENIED, 0.4) for s in range(3)}, **{(s, REPORTED): (s, REPORTED, 0.5) for s in range(3)},
        (0, INSULT): (0, INSULT, 1.0), (1, INSULT): (1, INSULT, 1.3), (2, INSULT): (2, INSULT, 1.3),
        (0, TARGET): (1, TARGET, 0.0), (0, THREAT): (2, THREAT, 0.0), (1, THREAT): (2, THREAT, 0.0),
        (2, TARGET): (1, TARGET, 0.5)}, labels)
    return compose(compose(denied, reported), weighed)


class ToxicityModel(NamedTuple):
    """Learned insults (a trailing ``*`` marks a word's beginning) with weights, and the fitted curve."""

    insults: dict[str, float]
    slope: float
    offset: float


class ClauseScorer:
    """Adds up the weights of a text's clauses."""

    def __init__(self, insults: dict[str, float]):
        self.machine = grammar()
        self.words = {w: x for w, x in insults.items() if not w.endswith("*")}
        self.starts = {w[:-1]: x for w, x in insults.items() if w.endswith("*")}
        self.lengths = sorted({len(w) for w in self.starts}, reverse=True)
        self.automaton = ahocorasick.Automaton()
        for w in {*self.words, *self.starts, *THREATS}:
            self.automaton.add_word(w, len(w))
        self.automaton.make_automaton()

    def insult(self, word: str) -> float:
        return max([self.words.get(word, 0.0), *(self.starts.get(word[:n], 0.0) for n in self.lengths)])

    def clause(self, words: list[str]) -> float:
        state, total = 0, 0.0
        for word in words:
            strength = self.insult(word)
            state, said, weight = self.machine[state, INSULT if strength else LABELS.get(word, OTHER)]
            total += weight * (strength or 1.0)
        return total

    def text(self, text: str | None) -> float:
        """Score of a whole text. Only clauses that may hold an insult or a threat are parsed."""
        low = (text or "").lower()
        hits = [end for end, length in self.automaton.iter(low) if end < length or not low[end - length].isalnum()]
        total, done = 0.0, -1
        for hit in hits:
            if hit > done:
                start = max(low.rfind(c, 0, hit) for c in ".!?;:\n") + 1
                clause = CLAUSE.match(low, start)
                done = clause.end() if clause else hit
                total += self.clause(WORD.findall(low[start:done]))
        return total


def learn_insults(sample: DataFrame, evidence: float = 20.0, most: int = 2000) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, with capped log-odds as weights.

    A term is a candidate if the likelihood ratio against even spread is at least
    ``evidence``, it is at least twenty times as common in toxic documents, and one in
    fifty of them (three or more) has it. Copies of
    a toxic text would make all its words candidates, so terms are taken strongest first,
    and only while three or more of their documents hold fewer than three terms so far.
    A term that begins like one already taken says nothing new.
    """
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}_']+"), F.lit(0))))
    starts = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in (4, 5, 6)]
    terms = (sample.select("doc_id", "label", word.alias("word"))
             .select("doc_id", "label", F.explode(F.array("word", *starts)).alias("term")).where("length(term) > 3").distinct())
    counts = terms.groupBy("term").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).where(F.col("a") >= max(3.0, 0.02 * toxic))
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    share = toxic / (toxic + clean)
    ratio = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0))
    odds = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    candidates = (counts.where((ratio >= evidence) & ((a / toxic) > 20 * (b / clean)))
                  .select("term", odds.alias("odds"), ratio.alias("ratio")).orderBy(F.desc("ratio"), "term").limit(most))
    # Both the terms and the sampled documents that hold them are bounded.
    held = (terms.where("label = 1").join(F.broadcast(candidates), "term").groupBy("term", "odds", "ratio")
            .agg(F.collect_list("doc_id").alias("docs")).collect())
    found, seen = {}, Counter()
    for r in sorted(held, key=lambda r: (-r["ratio"], r["term"])):
        stem = r["term"].rstrip("*")
        told = any(stem.startswith(k.rstrip("*")) or k.startswith(stem) for k in found)
        if not told and sum(seen[d] < 3 for d in r["docs"]) >= 3:
            found[r["term"]] = min(float(r["odds"]), 5.0) / 5.0
            seen.update(r["docs"])
    return found


def _totals(docs: DataFrame, insults: dict[str, float], *kept: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(insults)
        for batch in batches:
            totals = [scorer.text(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.float64()), *batch.columns[1:]], names=["total", *kept])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select("text", *kept).mapInArrow(run, f"total double, {kinds}")


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn the insults from a bounded labelled sample, then fit a logistic curve to the clause scores.

    The curve is fitted to counts per rounded score, with half a document of either
    kind added to each, so a clean split stays finite. Without both labels every
    text scores the same.
    """
    insults = learn_insults(sample)
    level = F.round(F.least("total", F.lit(3.0)), 1)
    counted = _totals(sample, insults, "label").groupBy(level.alias("x")).agg(
        F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).collect()
    if not insults or not counted:
        return ToxicityModel({}, 0.0, -3.0)
    x, a, b = (np.array([float(r[k]) for r in counted]) for k in ("x", "a", "b"))
    a, b = a + 0.5, b + 0.5
    design, fit = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ fit))
        weight = (a + b) * p * (1 - p)
        step = np.linalg.solve(design.T * weight @ design + 1e-3 * np.eye(2), design.T @ (a - (a + b) * p) - 1e-3 * fit)
        fit += np.clip(step, -2, 2)
    return ToxicityModel(insults, max(float(fit[0]), 0.0), float(fit[1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``); returns ``doc_id``, ``score`` from 0 to 1.

    Null and empty texts get the score of a text without any match.
    """
    capped = F.least("total", F.lit(3.0))
    return (_totals(docs.select("text", F.col("doc_id").cast("long")), model.insults, "doc_id")
            .select("doc_id", (1 / (1 + F.exp(-(capped * model.slope + model.offset)))).alias("score")))
