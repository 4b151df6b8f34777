"""Compression and whitening of vectors, against plain NumPy and Python on small made-up tables."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import compression, spectrum, whitening
from strata.llm.vectors import whole_vectors

ODD_ROWS = [(9001, None, 1, "x"), (9002, [None] + [0.5] * 7, 1, "x"), (9003, [math.nan] * 8, None, "x"), (9004, [math.inf] * 8, 2, "x")]
SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up_vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(5)
    points = rng.normal(size=(n, 8)).astype(np.float32) * np.linspace(0.1, 1, 8, dtype=np.float32)
    points[n // 2] = points[0]  # a repeated vector
    return [(i * 3 % n, points[i].tolist(), None if i % 5 == 0 else i % 3, "clash") for i in range(n)]


def test_compression_matches_plain_python(spark):
    rows = made_up_vectors(101)
    vectors = whole_vectors(spark.createDataFrame(rows + ODD_ROWS, SCHEMA).repartition(5), 1024)
    books = compression.fit_codebooks(vectors, parts=4, entries=10, rounds=3)
    found = {r["vec_id"]: (r["code"], r["error"]) for r in compression.compress(vectors, books).collect()}

    whole = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows}
    cut = {i: [v[p : p + 2] for p in range(0, 8, 2)] for i, v in whole.items()}
    expected = [[cut[i][p] for i in sorted(cut)[:10]] for p in range(4)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))
    for _ in range(3):
        for p, book in enumerate(expected):
            members = {}
            for parts in cut.values():
                members.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            expected[p] = [[sum(c) // len(c) for c in zip(*members[k], strict=True)] if k in members else e for k, e in enumerate(book)]
    assert books.tolist() == expected
    best = {i: [nearest(parts[p], expected[p]) for p in range(4)] for i, parts in cut.items()}
    assert found == {i: ("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}
    listed = ",".join(str(c) for book in expected for e in book for c in e)
    assert compression.codebook_digest(books) == hashlib.sha256(listed.encode()).hexdigest()


def test_compression_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(4, [1.0, 2.0, 3.0, 4.0]), (None, [1.0, 2.0, 3.0, 4.0]), (4, [0.0] * 4)], "vec_id long, embedding array<float>")
    vectors = whole_vectors(table, 1)
    coded = compression.compress(vectors, compression.fit_codebooks(vectors))
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in coded.collect()) == [(0, "01010101", 0), (4, "00000000", 0), (4, "01010101", 0)]
    nothing = vectors.filter("vec_id = 5")
    assert compression.compress(nothing, compression.fit_codebooks(nothing)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compression.fit_codebooks(vectors, parts=3)


def test_whitening_matches_a_decomposition_in_numpy(spark):
    rows = made_up_vectors(200)
    vectors = whole_vectors(spark.createDataFrame(rows + ODD_ROWS, SCHEMA).repartition(5), 64, offset=1_000_000)
    fitted = whitening.fit_whitening(vectors, components=5)
    points = np.array([[math.floor(64 * x) for x in v] for _, v, *_ in rows], dtype=float)
    centred = points - points.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    np.testing.assert_allclose(fitted.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    assert whitening.identity_error(vectors, fitted) < 1e-12

    white = {(r["vec_id"], r["component"]): r for r in whitening.whiten(vectors, fitted).collect()}
    assert len(white) == 5 * len(rows)
    for k in range(5):
        expected = centred @ directions[:, -1 - k] / math.sqrt(values[-1 - k])
        found = np.array([white[i, k + 1]["whitened"] for i, *_ in rows])
        np.testing.assert_allclose(found * np.sign(found @ expected), expected, atol=1e-10)
    total = [sum(column) for column in zip(*points.astype(int).tolist(), strict=True)]
    for (i, *_), point in zip(rows, points.astype(int).tolist(), strict=True):
        assert white[i, 1]["deviation"] == sum((200 * x - s) ** 2 for x, s in zip(point, total, strict=True))


def test_whitening_leaves_out_components_without_variance(spark):
    table = spark.createDataFrame([(i, [float(i % 3), 2.0 * (i % 3), 7.0]) for i in range(9)], "vec_id long, embedding array<float>")
    vectors = whole_vectors(table, 1)
    fitted = whitening.fit_whitening(vectors)
    assert fitted.projection.shape == (3, 1) and fitted.explained.tolist() == [1.0]
    assert whitening.whiten(vectors, fitted).agg(F.max("component")).first()[0] == 1
    one = vectors.filter("vec_id = 1")
    assert whitening.whiten(one, whitening.fit_whitening(one)).count() == 0
    assert whitening.fit_whitening(vectors.filter("vec_id = 99")) is None


def test_characteristic_polynomial_and_repeated_roots():
    matrix = np.array([[2, 1, 1, 0], [1, 2, 1, 0], [1, 1, 2, 0], [0, 0, 0, 10**25]], dtype=object)  # eigenvalues 1, 1, 4, 10^25
    polynomial = [1]
    for root in (1, 1, 4, 10**25):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0], strict=True)]
    assert spectrum.characteristic_polynomial(matrix) == polynomial
    values, vectors = spectrum.leading_components(matrix, 9)
    assert [float(v) for v in values] == [1e25, 4, 1, 1]
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-15)
    np.testing.assert_allclose(matrix[:3, :3].astype(float) @ vectors[:3, 1:], vectors[:3, 1:] * [4, 1, 1], atol=1e-14)
