"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Each of several independent trees sends
it down a path: a node picks one or two minwise tokens, and documents go on together
where they agree on one. Small nodes are compared exhaustively, large ones branch
again. Two sets of similarity s part in a tree's first step with chance 1 - s or
less, so a few trees find nearly every pair above the threshold.

Nodes compare short sketches, and full sets confirm what these suggest. Since only
groups are wanted, a first pass over a few trees confirms one link per document where
it can. A second pass over all trees compares only documents that are not connected
yet, inside their nodes, and reports a link only where it joins two groups. So a group
of many copies costs a few links per copy, not one per pair, and no link between
groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlens.llm.common import in_small_batches, small_side, stored
from matchlens.llm.components import connected_components

#: Minwise values per sketch, one byte each.
COORDINATES = 128
#: Independent trees, and how many of them the first pass uses.
TREES, FIRST_TREES = 8, 3
#: Larger nodes branch again, up to this many times; then they are cut into blocks.
NODE_SIZE, DEPTH = 4096, 4
#: A sketch's estimate may fall this far below the threshold (over four standard deviations).
SLACK = 0.15

_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z in lower case.

    A text with fewer words than a shingle has one, all its words; a text without
    words has none.
    """
    split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [w for s in split for w in s]
    hashes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.empty(0, np.uint64)
    factor, sets, start = np.uint64(0x9E3779B97F4A7C15), [], 0
    for s in split:
        own = hashes[start:start + len(s)]
        start += len(s)
        width = min(words, len(s))
        rolled = np.full(max(0, len(s) - width + 1) if width else 0, width, dtype=np.uint64)
        for k in range(width):
            rolled = (rolled ^ own[k:k + len(rolled)]) * factor
            rolled ^= rolled >> np.uint64(31)
        sets.append(np.unique(rolled))
    return sets


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    lowest = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        lowest = np.minimum(lowest, np.multiply.outer(shingles[start:start + 2048], MULTIPLIERS).min(axis=0))
    return lowest


def _roots(lowest: np.ndarray) -> list[int]:
    """First nodes of a set: each tree picks one minwise token, every fourth tree two."""
    chosen = [(tree, tree) for tree in range(TREES)] + [(tree, TREES + tree) for tree in range(0, TREES, 4)]
    # The lowest three bits name the tree.
    return [int(np.int64(np.uint64(int(lowest[c]) * (2 * c + 3) & (2**64 - 8) | tree).view(np.int64))) for tree, c in chosen]


def _sketch_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = shingle_sets(part.column(1).to_pylist(), words)
                lows = [minwise(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([low.astype(np.uint8).tobytes() for low in lows], pa.binary()),
                    pa.array([_roots(low) for low in lows], pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set_key", "sketch", "roots"])
    return run


class Node(NamedTuple):
    """Members of one node: ids, groups so far, sketches, and full sets if they were asked for."""

    key: list[int]
    ids: np.ndarray
    components: np.ndarray
    sketches: np.ndarray
    sets: list[np.ndarray]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Node]:
    """Rows arrive sorted by node, block and id; nodes with one member are left out."""
    key, rows = None, []

    def node() -> Iterator[Node]:
        if len(rows) > 1:
            ids, components, sketches, *sets = zip(*rows)
            yield Node(key, np.array(ids), np.array(components), np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), -1),
                       [np.frombuffer(s, np.uint64) for s in sets[0]] if sets else [])

    for batch in batches:
        for at, block, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if [at, block] != key:
                yield from node()
                key, rows = [at, block], []
            rows.append(row)
    yield from node()


def spanning_pairs(node: Node, least: float) -> Iterator[tuple[int, int]]:
    """Pairs that hold a node's likely groups together, at most one per member.

    Large nodes start from the member that agrees most with all others: copies of one
    original are often closer to it than to each other.
    """
    left, queue = np.arange(len(node.ids)), []
    if len(left) >= 16:
        common = np.array([np.bincount(c).argmax() for c in node.sketches.T])
        left = np.argsort(-(node.sketches == common).sum(axis=1), kind="stable")
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop(0)
        near = (node.sketches[left] == node.sketches[at]).mean(axis=1) >= least
        for other in left[near]:
            yield int(node.ids[at]), int(node.ids[other])
        queue.extend(left[near])
        left = left[~near]


def _likely(node: Node, at: int, components: np.ndarray, least: float) -> np.ndarray:
    """Members after ``at`` in other groups whose sketches are near."""
    other = np.flatnonzero(components[at + 1:] != components[at]) + at + 1
    return other[(node.sketches[other] == node.sketches[at]).mean(axis=1) >= least]


def open_members(node: Node, least: float) -> np.ndarray:
    """Ids of the members that may have a link to another group."""
    found = np.zeros(len(node.ids), bool)
    for at in range(len(node.ids) - 1):
        near = _likely(node, at, node.components, least)
        found[near] = True
        found[at] |= len(near) > 0
    return node.ids[found]


def joining_links(node: Node, least: float, percent: int) -> Iterator[tuple[int, int]]:
    """Confirmed links that join groups; members joined on the way are not compared again."""
    groups = node.components.copy()
    for at in range(len(node.ids) - 1):
        near = _likely(node, at, groups, least)
        if not len(near):
            continue
        own, others = node.sets[at], [node.sets[k] for k in near]
        flat = np.concatenate(others)
        places = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        sizes = np.array([len(s) for s in others])
        shared = np.add.reduceat((own[places] == flat).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
        for k in near[100 * shared >= percent * (len(own) + sizes - shared)]:
            if groups[k] != groups[at]:
                yield int(node.ids[at]), int(node.ids[k])
                groups[groups == groups[k]] = groups[at]


def _each_node(members: DataFrame, find: Callable[[Node], Iterator[tuple[int, ...]]], result: str) -> DataFrame:
    """Apply a function to every node and collect the tuples of longs that it yields."""
    names = [c.split()[0] for c in result.split(", ")]
    schema = pa.schema([(n, pa.int64()) for n in names])
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    def run(batches):
        rows = []
        for node in _nodes(batches):
            rows.extend(find(node))
            if len(rows) > 10_000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return members.repartition("node", "block").sortWithinPartitions("node", "block", "id").mapInArrow(run, result)


def _branch(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Send the members of large nodes on: each node picks a coordinate, every fourth node two."""
    step = lambda salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(COORDINATES)).cast("int")
    child = lambda c: F.xxhash64("node", c, F.substring("sketch", c + 1, 1)).bitwiseAND(F.lit(-8)).bitwiseOR(F.col("node").bitwiseAND(F.lit(7)))
    both = F.pmod(F.xxhash64("node"), F.lit(4)) == 0
    children = F.when(both, F.array(child(step(1)), child(step(2)))).otherwise(F.array(child(step(1))))
    return members.join(sketches, "id").select("id", F.explode(F.array_distinct(children)).alias("node"))


def tree_nodes(sets: DataFrame) -> DataFrame:
    """Final nodes with two members or more: ``node``, ``id``, ``size``."""
    members, final = sets.select("id", F.explode("roots").alias("node")), None
    for depth in range(DEPTH):
        counts = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        sized = stored(members.join(counts, "node"), "nodes")
        small = sized if depth == DEPTH - 1 else sized.where(F.col("size") <= NODE_SIZE)
        final = small if final is None else final.unionByName(small)
        large = sized.where(F.col("size") > NODE_SIZE)
        if large.isEmpty():
            break
        members = _branch(large, sets.select("id", "sketch"))
    return final


def _in_blocks(members: DataFrame, guests) -> DataFrame:
    """Cut nodes that stayed too large into blocks; ``guests`` visit every block of their node."""
    blocks = F.ceil(F.col("size") / NODE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return members.withColumn("block", F.explode(F.when(guests & (blocks > 1), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))


def _in_block_pairs(members: DataFrame) -> DataFrame:
    """Cut nodes that stayed too large so that every guest still meets every other member.

    Guests are the members outside the node's ``main`` component. They and the others
    are dealt into blocks apart, and each guest block meets each other block in a node
    of its own. So none holds more than two blocks, however many guests there are.
    """
    guest = F.col("component") != F.col("main")
    counts = members.where(F.col("size") > NODE_SIZE).groupBy("node").agg(F.count_if(guest).alias("_guests"))
    blocks = lambda n: F.ceil(n / NODE_SIZE).cast("long")
    main, guests = blocks(F.col("size") - F.col("_guests")), blocks(F.col("_guests"))
    own = F.when(guest, main + F.pmod(F.xxhash64("id"), guests)).otherwise(F.pmod(F.xxhash64("id"), main))
    others = F.when(guest, F.array_remove(F.sequence(F.lit(0).cast("long"), main + guests - 1), F.col("_own"))).otherwise(F.sequence(main, main + guests - 1))
    met = F.transform(others, lambda other: F.least(other, "_own") * (main + guests) + F.greatest(other, "_own"))
    return (members.join(counts, "node", "left").withColumn("_own", own)
            .withColumn("block", F.explode(F.when(F.col("_guests").isNull(), F.array(F.lit(0).cast("long"))).otherwise(met)))
            .drop("_guests", "_own"))


def full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Shingle sets (``id``, ``shingles``) of the wanted documents (``id``) only."""
    wanted = small_side(stored(wanted.distinct(), "wanted").withColumnRenamed("id", "doc_id"))

    def build(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [s.tobytes() for s in shingle_sets(part.column(1).to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    sets = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(build, "id long, shingles binary")
    return stored(sets.dropDuplicates(["id"]), "shingles")


def confirm_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose full shingle sets overlap enough."""
    pairs = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), words)

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda name, column: sets.select(F.col("id").alias(name), F.col("shingles").alias(column))
    return (pairs.join(side("b", "_y"), "b").join(side("a", "_x"), "a")
            .select("a", "b", "_x", "_y").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets are ``percent`` similar or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over such links) and ``kept`` (whether that is the document itself). Documents
    without words are linked with nothing. Rows that repeat an id are one document
    and are kept together. A row with a null id is linked with nothing, has a null
    component and is kept. Empty tables give an empty result.
    """
    sketched = stored(in_small_batches(docs).select("doc_id", "text").mapInArrow(
        _sketch_batches(words), "doc_id long, n_shingles long, set_key binary, sketch binary, roots array<bigint>"), "sketches")
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    # Equal sets count once, under their smallest id.
    first = F.min(F.struct("doc_id", "sketch", "roots")).alias("_first")
    sets = stored(usable.groupBy("set_key").agg(first, F.count("*").alias("copies"))
                  .select("set_key", "copies", F.col("_first.doc_id").alias("id"), F.col("_first.sketch").alias("sketch"),
                          F.col("_first.roots").alias("roots")), "sets")
    nodes = tree_nodes(sets)
    sketches = sets.select("id", "sketch")
    least = percent / 100 - SLACK

    early = nodes.where(F.col("node").bitwiseAND(F.lit(7)) < FIRST_TREES)
    pivots = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("size") / 32))) == 0
    members = _in_blocks(early, pivots).join(sketches, "id").withColumn("component", F.col("id"))
    columns = ["node", "block", "id", "component", "sketch"]
    pairs = _each_node(members.select(columns), lambda node: spanning_pairs(node, least), "a long, b long")
    links = stored(confirm_pairs(pairs, docs, words, percent), "links")
    found = connected_components(links)

    placed = nodes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed, "placed")
    mixed = placed.groupBy("node").agg(F.min("component").alias("main"), F.max("component").alias("_other")).where("main != _other").drop("_other")
    rest = _in_block_pairs(placed.join(mixed, "node")).join(sketches, "id").select(columns)
    likely = _each_node(rest, lambda node: ([*node.key, int(i)] for i in open_members(node, least)), "node long, block long, id long")
    likely = stored(likely, "likely")
    rest = rest.join(likely, ["node", "block", "id"]).join(full_sets(docs, likely.select("id"), words), "id")
    more = _each_node(rest.select(*columns, "shingles"), lambda node: joining_links(node, least, percent), "a long, b long")
    found = stored(connected_components(links.unionByName(more)), "components")

    copies = sets.where("copies > 1").select("set_key", F.col("id").alias("_first"))
    result = (sketched.select("doc_id", "n_shingles", "set_key").join(copies, "set_key", "left")
              .withColumn("_first", F.when(F.col("n_shingles") > 0, F.coalesce("_first", "doc_id")).otherwise(F.col("doc_id")))
              .withColumn("_first", F.when(F.col("doc_id").isNotNull(), F.col("_first")))
              .join(found, F.col("_first") == F.col("id"), "left"))
    component = F.coalesce("component", "_first")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
