"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then goes to one leaf. A query
walks the tree best bin first: a priority queue holds the nodes not yet opened, and
the nearest one is next. How many leaves it visits is calibrated: for some queries the
true neighbours are computed over all vectors, and visits widen until enough of those
lie in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from matchlens.llm.common import stored

SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
#: Vectors compared at once; larger leaves are split over several tasks.
BLOCK = 20_000


class Tree(NamedTuple):
    """Centres of all nodes; children of node i, or its leaf number. ``longest`` is the largest vector length."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]
    longest: float


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add one component that makes all vectors equally long, so that the nearest has the largest inner product."""
    rest = np.maximum(longest**2 - (vectors**2).sum(axis=1), 0.0)
    return np.column_stack([vectors, np.sqrt(rest)])


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)].copy()
    for _ in range(rounds):
        own = _distances(points, centres).argmin(axis=1)
        for c in range(k):
            if (own == c).any():
                centres[c] = points[own == c].mean(axis=0)
    return centres


def fit_tree(sample: np.ndarray, longest: float, leaf_size: int, seed: int = 3) -> Tree:
    """Split the sample by k-means until leaves are small. An empty sample gives one leaf."""
    rng, centres, children, leaf = np.random.default_rng(seed), [], [], []
    points = lifted(sample, longest)

    def grow(rows: np.ndarray) -> int:
        node = len(centres)
        centres.append(rows.mean(axis=0) if len(rows) else np.zeros(points.shape[1]))
        children.append([])
        leaf.append(-1)
        parts = []
        if len(rows) > leaf_size:
            own = _distances(rows, k_means(rows, BRANCHES, rng)).argmin(axis=1)
            parts = [rows[own == c] for c in range(BRANCHES) if (own == c).any()]
        if len(parts) > 1:
            children[node] = [grow(p) for p in parts]
        else:
            leaf[node] = sum(x >= 0 for x in leaf)
        return node

    grow(points)
    return Tree(np.array(centres), children, leaf, longest)


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each stored vector, from the root down."""
    points, found = lifted(vectors, tree.longest), np.empty(len(vectors), np.int32)

    def descend(node: int, rows: np.ndarray) -> None:
        if tree.leaf[node] >= 0:
            found[rows] = tree.leaf[node]
        elif len(rows):
            next_ = _distances(points[rows], tree.centres[tree.children[node]]).argmin(axis=1)
            for k, child in enumerate(tree.children[node]):
                descend(child, rows[next_ == k])

    descend(0, np.arange(len(vectors)))
    return found


def best_bins(tree: Tree, query: np.ndarray, visits: int) -> list[int]:
    """Leaves in the order in which a best-bin-first search reaches them."""
    norm = np.linalg.norm(query)
    point = np.append(query * (tree.longest / norm), 0.0)
    near = _distances(point[None], tree.centres)[0]
    queue, found = [(0.0, 0)], []
    while queue and len(found) < visits:
        _, node = heapq.heappop(queue)
        if tree.leaf[node] >= 0:
            found.append(tree.leaf[node])
        for child in tree.children[node]:
            heapq.heappush(queue, (near[child], child))
    return found


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are null, empty, zero or hold null or non-finite parts.

    Vectors of another length than most have no inner product with them and are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = (table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
            .where(~F.exists("embedding", bad)).where(F.exists("embedding", lambda x: x != 0)))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common["n"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 1))


def nearest(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of a block. Rough scores choose; scores that count are summed anew, alike for every block."""
    rough = np.where(ids == own, -np.inf, rough)
    if len(ids) > k:
        edge = np.partition(rough, len(ids) - k)[len(ids) - k]
        chosen = np.flatnonzero(rough >= edge - 1e-9 * max(1.0, abs(edge)) if np.isfinite(edge) else np.isfinite(rough))
    else:
        chosen = np.flatnonzero(np.isfinite(rough))
    exact = np.array([np.dot(vectors[i], query) for i in chosen])
    order = np.lexsort((ids[chosen], -exact))[:k]
    return ids[chosen][order], exact[order]


FOUND = "query_id long, ids array<bigint>, scores array<double>"
_FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])


def _search_blocks(k: int):
    """Rows arrive sorted by leaf and block, vectors before queries; queries stream past the block's vectors."""
    def search(ids, vectors, queries, points):
        rough = points @ vectors.T
        found = [nearest(p, ids, vectors, r, q, k) for q, p, r in zip(queries, points, rough)]
        return pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array([f[0].tolist() for f in found], pa.list_(pa.int64())),
                                           pa.array([f[1].tolist() for f in found], pa.list_(pa.float64()))], schema=_FOUND_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, parts = None, [], []
        for batch in batches:
            at = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy()
            asks = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            names, rows = batch.column(3).to_numpy(), _matrix(batch.column(4))
            edges = np.flatnonzero(np.diff(at) | np.diff(asks.astype(np.int8))) + 1
            for start, end in zip([0, *edges], [*edges, len(at)]):
                if start == end:
                    continue
                if at[start] != key:
                    key, ids, parts = at[start], [], []
                if not asks[start]:
                    ids.append(names[start:end])
                    parts.append(rows[start:end])
                elif ids:
                    if len(ids) > 1:
                        ids, parts = [np.concatenate(ids)], [np.concatenate(parts)]
                    for s in range(start, end, 256):
                        yield search(ids[0], parts[0], names[s:min(end, s + 256)], rows[s:min(end, s + 256)])
    return run


def _exact(vectors: DataFrame, names: np.ndarray, points: np.ndarray, k: int) -> dict[int, list[int]]:
    """True neighbours of a few given queries: every task keeps its k best, and those are merged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1))
            found = [nearest(p, ids, rows, r, q, k) for q, p, r in zip(names, points, points @ rows.T)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([f[0].tolist() for f in found], pa.list_(pa.int64())),
                                              pa.array([f[1].tolist() for f in found], pa.list_(pa.float64()))], schema=_FOUND_ARROW)

    merged = merge_best(vectors.mapInArrow(run, FOUND), k).select("query_id", F.transform("best", lambda b: b["vec_id"]).alias("ids"))
    return {r["query_id"]: r["ids"] for r in merged.collect()}


def merge_best(found: DataFrame, k: int) -> DataFrame:
    """The k best over all blocks of a query: ``best``, an array of (minus score, vec_id)."""
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("minus"), x["ids"].alias("vec_id")))
    return (found.select("query_id", pairs.alias("pairs")).groupBy("query_id")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("pairs"))), 1, k).alias("best")))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row of ``table`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by smaller id.
    ``recall`` is the share of true neighbours that the calibration must find. Unusable
    vectors take no part (see ``usable_vectors``); a query without candidates has no rows.
    """
    spark = table.sparkSession
    vectors = stored(usable_vectors(table), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = vectors.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pick = lambda df, n: df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toPandas()
    sample = np.stack(pick(vectors, SAMPLE_VECTORS)["embedding"].to_numpy())
    tree = fit_tree(sample, longest, leaf_size=max(64, len(sample) // 64))
    leaves = max(tree.leaf) + 1
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(leaf_of(shared.value, _matrix(batch.column(1))), pa.int32()))

    placed = stored(vectors.mapInArrow(place, "vec_id long, embedding array<double>, leaf int"), "leaves")

    trial = pick(vectors.where(is_query), CALIBRATION_QUERIES)
    visits = leaves
    if len(trial):
        names, points = trial["vec_id"].to_numpy(), np.stack(trial["embedding"].to_numpy())
        truth = _exact(vectors, names, points, k)
        wanted = spark.createDataFrame([(int(i),) for i in {i for ids in truth.values() for i in ids}] or [(-1,)], "vec_id long")
        where = {r["vec_id"]: r["leaf"] for r in placed.join(F.broadcast(wanted), "vec_id").select("vec_id", "leaf").collect()}
        steps = []
        for name, point in zip(names, points):
            reached = {leaf: n for n, leaf in enumerate(best_bins(tree, point, leaves), 1)}
            steps += [reached[where[i]] for i in truth.get(int(name), [])]
        visits = int(np.quantile(steps, recall, method="higher")) if steps else leaves

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [best_bins(shared.value, p, visits) for p in _matrix(batch.column(1))]
            yield batch.append_column("leaves", pa.array(bins, pa.list_(pa.int32())))

    sizes = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))  # a row per leaf
    asked = (vectors.where(is_query).mapInArrow(visit, "vec_id long, embedding array<double>, leaves array<int>")
             .select("vec_id", "embedding", F.explode("leaves").alias("leaf")).join(sizes, "leaf")
             .select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding"))
    held = placed.join(sizes, "leaf").select("leaf", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"),
                                             F.lit(False).alias("asks"), "vec_id", "embedding")
    found = (held.unionByName(asked).repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks")
             .mapInArrow(_search_blocks(k), FOUND))
    return (merge_best(found, k).select("query_id", F.posexplode("best").alias("_n", "_best"))
            .select("query_id", (F.col("_n") + 1).alias("rank"), F.col("_best.vec_id").alias("vec_id"), (-F.col("_best.minus")).alias("score")))
