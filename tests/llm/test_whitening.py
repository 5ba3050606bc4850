"""Whitened components against numpy on small random vectors."""

import numpy as np
import pytest

from boardpulse.llm import whitening


def made_up_vectors(n=300, size=6):
    rng = np.random.default_rng(2)
    return rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) + 1000


@pytest.mark.parametrize("kind", ["double", "float", "bigint"])
def test_whitened_values_equal_numpy(spark, kind, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(whitening, "PAIRS_PER_TASK", 3)
    values = made_up_vectors()
    if kind != "double":
        values = values.astype(np.float32 if kind == "float" else np.int64)
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(values)]
    odd = [(900, None, "x", 0), (901, [], "x", 0), (902, [None] * 6, "x", 0), (903, [1] * 5 if kind == "bigint" else [1.0] * 5, "x", 0)]
    if kind != "bigint":
        odd += [(904, [float("nan")] + [1.0] * 5, "x", 0), (905, [float("inf")] + [1.0] * 5, "x", 0)]
    table = spark.createDataFrame(rows + odd, f"vec_id long, vector array<{kind}>, component string, index int").repartition(3)
    found = whitening.whitened(table, components=4).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].unique().tolist() == list(range(300)) and set(found["n"]) == {300}
    centred = values.astype(np.float64) - values.astype(np.float64).mean(axis=0)
    spread, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ directions / np.sqrt(spread))[:, ::-1][:, :4]
    got = found["whitened"].to_numpy().reshape(300, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-6)
    assert np.allclose(found["explained"].to_numpy()[:4], spread[::-1][:4] / spread.sum())
    assert found["identity_error"].max() < 1e-9


def test_directions_without_spread_are_no_components(spark):
    schema = "vec_id long, vector array<double>"
    flat = spark.createDataFrame([(i, [float(i), 5.0]) for i in (1, 2, 2, 4)], schema)
    assert sorted((r.vec_id, r.component) for r in whitening.whitened(flat).collect()) == [(1, 1), (2, 1), (2, 1), (4, 1)]
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])] * 3):
        assert whitening.whitened(spark.createDataFrame(rows, schema)).collect() == []
