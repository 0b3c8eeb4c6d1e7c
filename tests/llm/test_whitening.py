"""Whitened vectors against the same steps in plain NumPy."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidecast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, index int, n string"


def test_whitened_vectors_equal_plain_numpy(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(2500, 6)) * [3, 2, 1, 0.5, 0.4, 0.1]).round(2).tolist()
    good += [good[7]] * 900  # one vector holds a good share of all rows
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(i, v, "other", 1, "column") for i, v in enumerate(good + odd)] + [(3, good[3], "other", 1, "column")]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), components=4).collect()
    x = np.floor(np.array(good, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(r.vec_id for r in got) == sorted([*range(len(good)), 3])
    white = np.array([r.whitened for r in got])
    same = want[[r.vec_id for r in got]]
    assert np.abs(white * np.sign((white * same).sum(0)) - same).max() < 1e-9
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert all(r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], total)) for r in got[:200])


def test_few_directions_and_no_vectors(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(5)], "vec_id long, embedding array<float>")
    rows = whiten(line).orderBy("vec_id").collect()
    assert [len(r.whitened) for r in rows] == [1] * 5 and math.isclose(abs(rows[0].whitened[0]), math.sqrt(2))
    assert whiten(line.where("vec_id = 2")).count() == 0  # one vector doesn't vary
    assert whiten(line.where("vec_id < 0")).count() == 0
    assert whiten(line.withColumn("embedding", F.lit(None).cast("array<float>"))).count() == 0
