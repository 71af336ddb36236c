"""Whitened vectors against numpy over all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlint.llm.whitening import COMPONENTS, whiten, whitened_embeddings
from ledgerlint.sources.catalog import read_table


def _same_up_to_sign(got, want):
    signs = np.sign((got * want).sum(axis=0))
    return np.abs(got * signs - want).max() < 1e-6


def _plain(x):
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(COMPONENTS, (values > 1e-9 * values[0]).sum())
    return (x - fit.mean(axis=0)) @ vectors[:, :k] / np.sqrt(values[:k]), values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whitened_embeddings_equal_numpy(spark, data_root, folder):
    rows = [r for r in read_table(spark, f"{data_root}/{folder}", "embeddings").collect() if r["embedding"]]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r["embedding"]] for r in rows])
    want, values = _plain(x)
    out = whitened_embeddings(spark, f"{data_root}/{folder}").toPandas()
    table = out.pivot(index="vec_id", columns="component", values="whitened").loc[[r["vec_id"] for r in rows]].to_numpy()
    assert table.shape == (len(rows), 16) and _same_up_to_sign(table, want)
    fit = np.unique(x, axis=0)
    sums = fit.sum(axis=0)
    deviation = {r["vec_id"]: sum(int(g) ** 2 for g in len(fit) * v - sums) for r, v in zip(rows, x)}
    assert dict(zip(out["vec_id"], out["deviation"])) == deviation
    explained = out.groupby("component")["explained"].first().to_numpy()
    assert np.abs(explained - values[:16] / values.sum()).max() < 1e-9
    assert (out["n"] == len(fit)).all() and out["identity_error"].max() < 1e-6 and out["identity_error"].nunique() == 1


def test_copies_count_once_and_unusable_vectors_are_dropped(spark):
    # Made-up vectors of four numbers that fill only two dimensions, one copied fifty times.
    rng = np.random.default_rng(2)
    plane = rng.normal(size=(40, 2)).round(1) @ np.array([[1.0, 2.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]])
    rows = [(k, v.tolist()) for k, v in enumerate(plane)] + [(100 + k, plane[0].tolist()) for k in range(50)]
    odd = [(200, None), (201, []), (202, [1.0]), (203, [None, 1.0, 1.0, 1.0]), (204, [math.nan] * 4), (205, [math.inf] * 4), (206, [1e300] * 4)]
    got, learned = whiten(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(6))
    got = {r["id"]: r for r in got.collect()}
    assert sorted(got) == [k for k, _ in rows]
    x = np.array([got[k]["x"] for k, _ in rows])
    want, _ = _plain(x)
    assert learned.n == len(np.unique(x, axis=0)) and learned.identity_error < 1e-6
    assert _same_up_to_sign(np.array([got[k]["whitened"] for k, _ in rows]), want)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_vectors_or_no_variance(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got, _ = whiten(rows)
    assert [r["whitened"] for r in got.collect()] == [[] for v in vectors if v]
