"""Ranked lexical search: the best documents for each of many queries, exactly.

Every document's counts of the asked terms are stored once. Tasks then build a small
index over some thousand documents at a time. It clusters each term's posting list into
blocks of similar documents and sums a block up by the largest value of every term in it.
A query skips a block only if even these largest values, all in one document, could not
reach the query's results so far.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from matchlens.llm.common import pieces, stored

#: A term: a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: For UTF-8 bytes: lower-cases A-Z and turns what separates terms into spaces.
SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Terms of all queries answered in one pass over the documents, and their number, about. More queries take more passes.
PASS_TERMS = 8192
PASS_QUERIES = 1024
#: Values (documents times terms) that a task indexes at once, and the documents of a block, about.
INDEX_CELLS = 1 << 24
BLOCK = 64
#: Groups into which each query's results are dealt before the final ranking.
MERGE_GROUPS = 64


class Queries(NamedTuple):
    """Queries of one pass: ids, the terms they hold, and how often (queries by terms)."""

    ids: list[int]
    terms: list[str]
    counts: np.ndarray


def count_terms(docs: DataFrame, terms: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, its number of terms ``n``, and places and counts of those in ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast({t.encode(): i for i, t in enumerate(terms)})
    space = re.compile(b" ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, n, found = batch.slice(start, 256), [], []
                for data in part.column(1).cast(pa.binary()):
                    total, counts = 0, Counter()
                    for piece in pieces((data.as_py() or b"").translate(SPACED), space):
                        words = piece.split()
                        total += len(words)
                        counts.update(filter(places.__contains__, words))
                    n.append(total)
                    found.append({places[w]: c for w, c in counts.items()})
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                     pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class Ranking:
    """The best documents of each query so far, and the search through more of them."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int):
        self.values, self.k = queries.counts * weights, k
        self.terms = [np.flatnonzero(v) for v in self.values]
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.ids]
        self.directions = np.random.default_rng(5).normal(size=(len(queries.terms), 16)) * weights[:, None]

    def floor(self, query: int) -> int:
        """The score that a document needs at least to enter a query's results."""
        scores = self.best[query][0]
        return int(scores[-1]) if len(scores) == self.k else 1

    def blocks(self, docs: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list in the order of its blocks, and where they start: documents go to the most similar of some."""
        if len(docs) <= BLOCK:
            return docs, np.zeros(1, int)
        nearest = (sketches[docs] @ sketches[docs[::BLOCK]].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        return docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def add(self, ids: np.ndarray, lengths: np.ndarray, owner: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """Search documents, given their term counts as (owner, term, count) in the order of owners."""
        damping = 12 * (75 + lengths)
        share = 1_000_000_000 * count // (1000 * count + damping[owner])
        table = np.zeros((len(ids), len(self.directions)), np.int32)
        table[owner, term] = share
        sketches = np.zeros((len(ids), self.directions.shape[1]))
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sketches[owner[first]] = np.add.reduceat(self.directions[term] * share[:, None], first)
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        by_term = np.argsort(term, kind="stable")
        edges = np.searchsorted(term[by_term], np.arange(len(self.directions) + 1))
        held, largest = np.diff(edges), table.max(axis=0, initial=0)

        # A document without any of a query's remaining terms cannot reach the floor: the others together stay below it.
        floors = np.array([self.floor(q) for q in range(len(self.terms))])
        asking: dict[int, list[int]] = {}
        for q, terms in enumerate(self.terms):
            longest = terms[np.argsort(-held[terms], kind="stable")]
            needed = np.cumsum(self.values[q, longest] * largest[longest]) >= floors[q]
            for t in longest[needed & (held[longest] > 0)].tolist():
                asking.setdefault(t, []).append(q)

        reached = np.zeros((len(ids), len(self.terms)), bool)
        for t, queries in asking.items():
            docs, starts = self.blocks(owner[by_term[edges[t]:edges[t + 1]]], sketches)
            values = self.values[queries]
            asked = np.flatnonzero(values.any(axis=0))
            summaries = np.maximum.reduceat(table[np.ix_(docs, asked)], starts, axis=0).astype(np.int64)
            live = summaries @ values[:, asked].T >= floors[queries]
            reached[np.ix_(docs, queries)] |= np.repeat(live, np.diff(starts, append=len(docs)), axis=0)
        for q in np.flatnonzero(reached.any(axis=0)).tolist():
            docs = np.flatnonzero(reached[:, q])
            self.keep(q, table[np.ix_(docs, self.terms[q])].astype(np.int64) @ self.values[q, self.terms[q]], ids[docs])

    def keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor(query)
        scores, ids = (np.concatenate(x) for x in zip(self.best[query], (scores[good], ids[good])))
        order = np.lexsort((ids, -scores))[:self.k]
        self.best[query] = scores[order], ids[order]


def _shards(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents in groups that fit one index: (ids, n, owner, term, count). The first group is small, to find first results."""
    size = 256
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            part = batch.slice(start, size)
            start, size = start + size, max(256, INDEX_CELLS // terms)
            ids, n, places, counts = (part.column(i) for i in range(4))
            yield (ids.fill_null(np.iinfo(np.int64).max).to_numpy(), n.to_numpy(), np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()),
                   places.flatten().to_numpy(), counts.flatten().to_numpy())


def _best_per_task(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query."""
    totals = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    holding = {r["term"]: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    docs, per_doc = totals["docs"], totals["terms"]
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(queries.terms))], np.int64)
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        ranking = Ranking(queries, weights, k)
        for ids, n, *found in _shards(batches, len(queries.terms)):
            ranking.add(ids, 25 * n * docs // max(per_doc, 1), *found)
        for query, (scores, ids) in zip(queries.ids, ranking.best):
            if len(ids):
                none = ids == np.iinfo(np.int64).max
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(ids), pa.int64()), pa.array(ids, mask=none), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = F.col("score").desc(), F.col("doc_id").asc_nulls_last()
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)


def search_ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts less the more often it is
    repeated and the longer the document is. Equal scores go by ascending ``doc_id``, a
    null id last; repeated documents are ranked one by one. Null and empty texts match
    nothing. Of several texts for one ``item_id`` the smallest counts. Other columns are
    ignored. Queries are answered in passes of a bounded size, each over all documents.
    """
    words = F.regexp_extract_all(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(TERM), F.lit(0))
    asked = stored(items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
                   .select("item_id", F.explode(words).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("count")), "query-terms")
    size = asked.agg(F.count("*"), F.count_distinct("item_id")).first()
    passes = max(1, math.ceil(size[0] / PASS_TERMS), math.ceil(size[1] / PASS_QUERIES))
    found = None
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        if not rows:
            continue
        ids, terms = sorted({r["item_id"] for r in rows}), sorted({r["term"] for r in rows})
        place, column = {i: n for n, i in enumerate(ids)}, {t: n for n, t in enumerate(terms)}
        counts = np.zeros((len(ids), len(terms)), np.int64)
        for r in rows:
            counts[place[r["item_id"]], column[r["term"]]] = r["count"]
        best = _best_per_task(stored(count_terms(docs, terms), "term-counts"), Queries(ids, terms, counts), k)
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    # Each query first keeps the best of several groups, so that no task ranks the results of all tasks.
    dealt = found.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    return _ranked(_ranked(dealt, k, "item_id", "_group"), k, "item_id").select("item_id", "rank", "doc_id", "score")
