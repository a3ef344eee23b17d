"""Whitening and vector codes on small random vectors, against dense versions of the same rules."""

import hashlib

import numpy as np
import pytest

from flowlens.llm import vector_codes, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string"


def embeddings(rows: int, length: int) -> list:
    """Random vectors among odd rows: nulls, a null entry, no number, another length, copies."""
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(rows, length)) * np.linspace(0.01, 2, length)).tolist()
    vectors[3:9] = [vectors[3]] * 6
    out = [(i, v, i % 3 or None, "own") for i, v in enumerate(vectors)]
    broken = [None, [], [None] + vectors[0][1:], [float("nan")] * length, [float("inf")] * length, vectors[0][1:]]
    return out + [(1000 + i, v, 1, None) for i, v in enumerate(broken)]


def table(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_components_equal_the_eigenvectors_of_the_covariance(spark, tmp_path):
    rows = embeddings(200, 40)
    found = whitening.whitened_embeddings(spark, table(spark, tmp_path, rows)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array([r[1] for r in rows[:200]], np.float32).astype(float)).astype(int) + 1_000_000
    scaled = 200 * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(scaled.T @ (scaled / 200**3))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    wanted = scaled / 200 @ vectors / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(200, 32)
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-7)
    assert found["deviation"].tolist() == np.repeat((scaled**2).sum(axis=1), 32).tolist()
    assert set(found["n"]) == {200} and found["identity_error"].max() < 1e-9


def test_equal_and_dependent_vectors_have_no_needless_components(spark):
    def fitted(vectors):
        return whitening.fit_whitening(spark.createDataFrame([(v,) for v in vectors], "x array<double>"), "x")

    assert fitted([[1.0, 2.0]] * 4).components.shape == (2, 0)
    line = fitted([[float(i), 2.0 * i, 7.0] for i in range(9)])
    assert np.allclose(np.abs(line.components[:, 0]), [1 / 5**0.5, 2 / 5**0.5, 0]) and line.components.shape == (3, 1)


def dense_codes(x: np.ndarray, rounds: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = x.reshape(len(x), 8, -1).transpose(1, 0, 2)
    book = parts[:, :16].copy()
    for turn in range(rounds + 1):
        distance = ((parts[:, :, None] - book[:, None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        if turn < rounds:
            for part, entry in np.ndindex(book.shape[:2]):
                own = parts[part][nearest[part] == entry]
                if len(own):
                    book[part, entry] = own.sum(axis=0) // len(own)
    return nearest.T, distance.min(axis=2).sum(axis=0), book


@pytest.mark.parametrize("leaf", [1, 48])
def test_codes_equal_those_of_comparing_everything(spark, tmp_path, monkeypatch, leaf):
    monkeypatch.setattr(vector_codes, "LEAF_POINTS", leaf)
    rows = embeddings(400, 16)
    found = {r["vec_id"]: r for r in vector_codes.coded_embeddings(spark, table(spark, tmp_path, rows)).collect()}
    x = np.floor(4096 * np.array([r[1] for r in rows[:400]], np.float32).astype(float)).astype(int)
    codes, errors, book = dense_codes(x)
    by_label = {label: sum(int(e) for e, r in zip(errors, rows, strict=False) if r[2] == label) for label in (None, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    assert found.keys() == set(range(400))
    for i, row in found.items():
        assert (row["code"], row["error"]) == (bytes(codes[i].tolist()).hex(), errors[i])
        assert (row["label_error"], row["codebooks_sha256"]) == (by_label[rows[i][2]], digest)


def test_balls_settle_points_without_comparing_them():
    # Made-up points in tight groups, so that whole balls have one nearest entry; small whole numbers make ties.
    rng = np.random.default_rng(6)
    centres = rng.integers(-50, 50, (20, 3)) * 100
    for spread in (3, 4000):
        points = centres[rng.integers(0, 20, (2, 1500))] + rng.integers(0, spread, (2, 1500, 3))
        book = np.concatenate([points[:, :9], points[:, :2]], axis=1)
        forest = vector_codes.plant(points)
        codes, error = vector_codes.encode(forest, book)
        distance = ((points[:, :, None] - book[:, None]) ** 2).sum(axis=3)
        assert (codes == distance.argmin(axis=2).T).all() and (error == distance.min(axis=2).sum(axis=0)).all()
        if spread == 3:
            assert (vector_codes.assign(forest, book)[2] < 0).mean() > 0.5


def test_tables_without_complete_vectors_give_no_rows(spark, tmp_path):
    folder = table(spark, tmp_path, [(1, None, 1, None), (2, [], None, None)])
    assert not whitening.whitened_embeddings(spark, folder).collect()
    assert not vector_codes.coded_embeddings(spark, folder).collect()


def test_few_vectors_make_few_entries(spark, tmp_path):
    folder = table(spark, tmp_path, [(2, [1.0, 2.0, 3.0], 1, None), (1, [1e30, 0.0, -1e30], 1, None)])
    rows = {r["vec_id"]: r for r in vector_codes.coded_embeddings(spark, folder).collect()}
    assert rows[1]["error"] == rows[2]["error"] == 0
    assert len(whitening.whitened_embeddings(spark, folder).collect()) == 2
