"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Components become integers, so that all sums and distances are exact and do not depend
on how the rows are dealt out. Each dimension has a dictionary of its distinct integers.
The squared differences of those few values to all entries are tabulated once per batch,
and the distances of all parts are looked up there and added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from matchlens.llm.common import map_column

SCALE = 256
#: Integers up to this size have squared distances that fit a long, in vectors of up to two million components.
LARGEST = 1 << 20


def usable(vector: Column, length: int | None = None) -> Column:
    """Whether a vector has components (``length`` of them, if given), all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) == length if length else F.size(vector) > 0) & finite, F.lit(False))


def integers(column: pa.Array) -> np.ndarray:
    """The floors of the scaled components, one row for each vector."""
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(column), -1)
    if values.size and np.abs(values).max() > LARGEST:
        raise ValueError(f"vectors have components beyond {LARGEST // SCALE}; scale them down first")
    return values.astype(np.int64)


def part_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry, from a table for each dimension's distinct integers."""
    total = np.zeros((len(part), len(entries)), np.int64)
    for values, centres in zip(part.T, entries.T):
        distinct, place = np.unique(values, return_inverse=True)
        total += ((distinct[:, None] - centres) ** 2)[place]
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry (ties: the first) and its squared distance."""
    found = [part_distances(part, entries) for part, entries in zip(np.split(vectors, len(codebooks), axis=1), codebooks)]
    return np.stack([d.argmin(axis=1) for d in found], axis=1), np.stack([d.min(axis=1) for d in found], axis=1)


def _sums(df: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """The sum of each entry's nearest parts, by position, and their number."""
    shared = df.sparkSession.sparkContext.broadcast(codebooks)
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            vectors = integers(batch.column(0))
            if len(vectors):
                codes, _ = nearest_entries(vectors, shared.value)
                for p, part in enumerate(np.split(vectors, parts, axis=1)):
                    counts[p] += np.bincount(codes[:, p], minlength=size)
                    for i in range(width):
                        totals[p, :, i] += np.bincount(codes[:, p], part[:, i], size).astype(np.int64)
        slots = np.arange(totals.size)
        used = np.repeat(counts.ravel(), width)
        yield pa.RecordBatch.from_arrays([pa.array(x[used > 0]) for x in (slots, totals.ravel(), used)], names=["slot", "total", "n"])

    return df.select(vector).mapInArrow(run, "slot long, total long, n long").groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def fit_codebooks(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) of integers, fitted on all usable vectors of ``df``.

    They start as the parts of the ``size`` vectors with the smallest ids; repeated ids go
    by the vectors' values. Each round gives every part to its nearest entry and moves
    entries to the floor of their parts' mean; entries without parts stay. Only sums for
    each entry leave the tasks. Fewer vectors give shorter codebooks, and none gives
    codebooks without entries. Vectors of another length than the one with the smallest
    id take no part.
    """
    if size > 256:
        raise ValueError("codes hold one byte for each part, so codebooks have 256 entries at most")
    order = F.col(id_column).asc_nulls_last(), F.col(vector)
    length = df.where(usable(F.col(vector))).orderBy(*order).select(F.size(vector)).first()
    if length is None:
        return np.zeros((parts, 0, 0), np.int64)
    df = df.where(usable(F.col(vector), length[0]))
    first = df.select(id_column, vector).orderBy(*order).limit(size).toArrow().column(1).combine_chunks()
    codebooks = np.stack(np.split(integers(first), parts, axis=1))
    for _ in range(rounds):
        moved = codebooks.reshape(-1).copy()
        for r in _sums(df, vector, codebooks).collect():
            moved[r["slot"]] = r["total"] // r["n"]
        codebooks = moved.reshape(codebooks.shape)
    return codebooks


def encode_vectors(df: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Add ``code``, one byte for each part, and ``error``, the squared distance to the coded vector.

    Rows whose vector is null, holds a null or non-finite component or has another length
    than the codebooks are left out. Other columns stay, but for any already named ``code`` or ``error``.
    """
    shared = df.sparkSession.sparkContext.broadcast(codebooks)

    def convert(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("code", pa.binary()), ("error", pa.int64())]))
        codes, distances = nearest_entries(integers(column), shared.value)
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(distances.sum(axis=1))], ["code", "error"])

    parts, _, width = codebooks.shape
    coded = map_column(df.where(usable(F.col(vector), parts * width) if width else F.lit(False)), vector, "_coded", "struct<code:binary,error:bigint>", lambda: convert)
    return coded.select(*[c for c in df.columns if c.lower() not in ("code", "error")], "_coded.*")


def decode_vectors(df: DataFrame, codebooks: np.ndarray, code: str = "code", vector: str = "decoded") -> DataFrame:
    """Add the vector that each code stands for. A null code gives a null vector."""
    entries = F.array(*[F.array(*[F.array(*[F.lit(float(x) / SCALE) for x in e]) for e in book]) for book in codebooks])
    part = lambda i: entries[i][F.conv(F.substring(F.hex(code), 2 * i + 1, 2), 16, 10).cast("int")]
    whole = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(codebooks) - 1)), part))
    return df.withColumn(vector, F.when(F.col(code).isNotNull(), whole))
