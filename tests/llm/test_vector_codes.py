"""Vector codes against a plain computation of all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import vector_codes


def plain_codes(vectors, parts, size, rounds):
    x = np.floor(256 * vectors).astype(int)
    pieces = [x[:, p * x.shape[1] // parts:(p + 1) * x.shape[1] // parts] for p in range(parts)]
    books = [p[:size].copy() for p in pieces]
    for turn in range(rounds + 1):
        distances = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(pieces, books)]
        codes = [d.argmin(axis=1) for d in distances]
        if turn < rounds:
            for p, b, c in zip(pieces, books, codes):
                for k in set(c.tolist()):
                    b[k] = p[c == k].sum(axis=0) // (c == k).sum()
    return np.stack(codes, axis=1), sum(d.min(axis=1) for d in distances), np.stack(books)


@pytest.mark.parametrize("rows", [5, 400])
def test_codes_equal_a_plain_computation(spark, rows):
    rng = np.random.default_rng(rows)
    x = np.round(rng.normal(size=(rows, 8)), 2)
    x[3] = x[1]
    odd = [(-1, None, "a"), (-2, [], "a"), (-3, [None] * 8, "a"), (-4, [float("nan")] * 8, "a"), (-5, [float("inf")] * 8, "a"), (rows, [0.5] * 7, "a")]
    table = spark.createDataFrame([*((i, v.tolist(), "b") for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>, error string").repartition(3)
    books = vector_codes.fit_codebooks(table, parts=4, size=16, rounds=2)
    codes, errors, expected = plain_codes(x, 4, 16, 2)
    assert (books == expected).all()
    found = vector_codes.decode_vectors(vector_codes.encode_vectors(table, books), books).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == list(range(rows))
    assert [list(r.code) for r in found] == codes.tolist() and [r.error for r in found] == errors.tolist()
    for r, v in zip(found, np.floor(256 * x)):
        assert ((256 * np.array(r.decoded) - v) ** 2).sum() == r.error


def test_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<double>")
    assert vector_codes.encode_vectors(table, vector_codes.fit_codebooks(table)).count() == 0


def test_components_too_large_for_exact_sums_are_refused():
    import pyarrow as pa

    with pytest.raises(ValueError, match="scale them down"):
        vector_codes.integers(pa.array([[1e30]]))
