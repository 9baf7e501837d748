"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Documents become vectors of hashed character and word-shape terms, weighted by how
rare a term is and reduced by singular value decomposition. The labelled vectors go
to every task, which computes the cosine with each of them for every document; the
nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from matchlens.llm.common import in_small_batches

#: Hashed terms of each kind: byte triples, shapes of five characters, and repetition levels.
TRIPLES, SHAPES, LEVELS = 512, 512, 24
TERMS = TRIPLES + SHAPES + 3 * LEVELS

#: Character classes: other, lower case, upper case, digit, blank, line break; punctuation keeps its own.
CLASSES = np.zeros(256, np.uint32)
for _i in range(256):
    _c = chr(_i)
    CLASSES[_i] = (1 if _c.islower() or _i > 127 else 2 if _c.isupper() else 3 if _c.isdigit() else 4 if _c in " \t\r"
                   else 5 if _c == "\n" else 6 + _i % 26)


class QualityModel(NamedTuple):
    """A fitted model: at most ``sample_rows`` labelled vectors, so its size is bounded."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def term_counts(text: str | None) -> np.ndarray:
    """Counts of hashed terms in a whole text."""
    counts = np.zeros(TERMS, np.float32)
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        triple = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA6B) ^ wide[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(23)
        counts[:TRIPLES] = np.bincount(triple, minlength=TRIPLES)
    if len(data) >= 5:
        c = CLASSES[data]
        shape = ((((c[:-4] * 33 + c[1:-3]) * 33 + c[2:-2]) * 33 + c[3:-1]) * 33 + c[4:]) * np.uint32(0x9E3779B1) >> np.uint32(23)
        counts[TRIPLES:TRIPLES + SHAPES] = np.bincount(shape, minlength=SHAPES)
    counts = np.log1p(counts)
    words = (text or "").split()
    if words:
        # One term for each level of word variety, of immediate repetition and of length.
        variety = len(set(words)) / len(words)
        echoes = sum(map(str.__eq__, words, words[1:])) / len(words)
        for kind, level in enumerate((variety, echoes, min(1.0, np.log1p(len(words)) / 12))):
            counts[TRIPLES + SHAPES + kind * LEVELS + int(level * (LEVELS - 1))] = 4.0
    return counts


def _weigh(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    rows = counts * rarity
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_quality(sample: DataFrame, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Fit on a bounded table of labelled documents (``text``, ``label`` 0 or 1).

    An empty sample gives a model without neighbours, which scores everything 0.5.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(t).astype(np.float16).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1), batch.column(2)], names=["counts", "label", "doc_id"])

    rows = sorted(sample.select("text", "label", "doc_id").mapInArrow(count, "counts binary, label int, doc_id long").collect(),
                  key=lambda r: r["doc_id"])
    if not rows:
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.5
    weighed = _weigh(counts, rarity)
    _, axes = np.linalg.eigh(weighed.T @ weighed)
    axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32)
    return QualityModel(rarity, axes, _unit(weighed @ axes), np.array([r["label"] for r in rows], np.float32), neighbours)


def vote(model: QualityModel, vectors: np.ndarray) -> np.ndarray:
    """Similarity-weighted share of label 1 among each vector's nearest labelled ones."""
    if not len(model.vectors):
        return np.full(len(vectors), 0.5)
    cosines = vectors @ model.vectors.T
    k = min(model.neighbours, len(model.vectors))
    nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** 8
    return np.clip((weights * model.labels[nearest]).sum(axis=1) / weights.sum(axis=1), 0.0, 1.0)


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """Add a column with the quality of each whole text, from 0 to 1.

    Null and empty texts are scored like any other, by what labelled texts are nearest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for start in range(0, len(texts), 256):
            counts = np.stack([term_counts(t) for t in texts.slice(start, 256).to_pylist()])
            found.append(vote(shared.value, _unit(_weigh(counts, shared.value.rarity) @ shared.value.axes)))
        return pa.array(np.concatenate(found), pa.float64())

    # Only the texts go to Python, so that other columns need no room there.
    return in_small_batches(docs).withColumn(score, scores("text"))
