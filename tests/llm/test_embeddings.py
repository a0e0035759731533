"""Vector codes and whitening against direct computation over small made-up vectors."""

import hashlib

import numpy as np
import pytest

from quarry.llm import queries, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, id string, kept string"


def made_up(n=300, length=16, seed=1):
    """Vectors around a few centres, with copies, repeated ids, and columns named like the operators' own."""
    random = np.random.default_rng(seed)
    points = (random.integers(-3, 4, (5, length))[random.integers(0, 5, n)] / 4 + random.normal(0, 0.1, (n, length))).astype("f4")
    points[n // 2 :: 3] = points[0]  # one vector makes up a sixth of the rows
    return [(i // 2 * 2 if i > n - 9 else i, [float(v) for v in p], None if i % 7 == 0 else i % 3, "x", "id", "kept") for i, p in enumerate(points)]


UNUSABLE = [(1000, None, 1, "", "", ""), (1001, [0.5] * 15 + [None], 1, "", "", ""), (1002, [float("nan")] + [0.5] * 15, 1, "", "", ""), (1003, [float("-inf")] * 16, None, "", "", ""), (1004, [], 1, "", "", "")]


def stored(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    x = np.array([[int(np.floor(4096 * v)) for v in r[1]] for r in rows])
    x = x.reshape(len(rows), parts, -1)
    books = x[:entries].copy()

    def near():
        away = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        chosen, _ = near()
        for entry in range(len(books)):
            for part in range(parts):
                members = x[chosen[:, part] == entry, part]
                if len(members):
                    books[entry, part] = members.sum(axis=0) // len(members)
    chosen, away = near()
    errors = away.sum(axis=1)
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + int(error)
    digest = hashlib.sha256(",".join(str(v) for v in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in code), int(e), by_label[r[2]], digest) for r, code, e in zip(rows, chosen, errors))


@pytest.mark.parametrize("n", [300, 5])
def test_codes_equal_plain_lloyd(spark, tmp_path, n):
    rows = made_up(n)
    found = queries.vector_codes_and_errors(spark, stored(spark, tmp_path, rows + UNUSABLE))
    assert sorted(map(tuple, found.collect())) == plain_codes(rows)


def test_codes_of_nothing(spark, tmp_path):
    assert queries.vector_codes_and_errors(spark, stored(spark, tmp_path, UNUSABLE)).collect() == []


def test_nearest_is_exact_for_large_numbers():
    points = np.array([[1 << 27, -(1 << 27)], [3, 4]])
    entries = np.array([[0, 0], [(1 << 27) - 1, -(1 << 27)], [0, 0]])
    entry, away = vector_codes.nearest(points, entries)
    assert entry.tolist() == [1, 0] and away.tolist() == [1, 25]


def test_vectors_of_several_lengths_are_an_error(spark):
    rows = spark.createDataFrame([(1, [0.5] * 8), (2, [0.5] * 16)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="between 8 and 16"):
        vector_codes.compress(rows)


def test_whitening_equals_direct_eigenvectors(spark, tmp_path):
    rows = made_up()
    found = queries.whitened_components(spark, stored(spark, tmp_path, rows + UNUSABLE)).toPandas()
    x = np.floor(256 * np.array([r[1] for r in rows], "f8")).astype("i8")
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(found) == 4 * len(rows) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for c in range(4):
        part = found[found["component"] == c + 1]
        assert np.allclose(part["explained"], values[c] / np.var(fit, axis=0).sum(), rtol=1e-9)
        got = sorted(zip(part["vec_id"], part["deviation"], part["whitened"]))
        want = [sorted(zip([r[0] for r in rows], ((n * x - sums) ** 2).sum(axis=1), sign * white[:, c])) for sign in (1, -1)]
        assert any(np.allclose(got, w, atol=1e-8, rtol=1e-9) for w in want)


@pytest.mark.parametrize("rows", [[], UNUSABLE, [(1, [0.5] * 16, 1, "", "", ""), (2, [0.5] * 16, 1, "", "", "")]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert queries.whitened_components(spark, stored(spark, tmp_path, rows)).collect() == []


def test_whitening_leaves_out_components_without_variance(spark, tmp_path):
    rows = [(i, [i / 4] * 8 + [0.0] * 8, 1, "", "", "") for i in range(5)]
    found = queries.whitened_components(spark, stored(spark, tmp_path, rows)).collect()
    assert {r["component"] for r in found} == {1} and len(found) == 5 and abs(found[0]["explained"] - 1) < 1e-12


def test_a_steep_spectrum_is_certified():
    random = np.random.default_rng(3)
    basis = np.linalg.qr(random.standard_normal((60, 60)))[0]
    true = np.concatenate([[1e6, 3e3, 40.0, 5.0], np.linspace(4.5, 0.1, 56)])
    covariance = (basis * true) @ basis.T
    values, vectors = whitening.leading_eigenvectors(lambda block: covariance @ block, 60, 4)
    assert np.allclose(values, true[:4], rtol=1e-9)
    assert np.allclose(np.abs((basis[:, :4] * vectors).sum(axis=0)), 1, atol=1e-9)
