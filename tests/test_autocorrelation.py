"""Autocorrelations against their defining equations, solved directly."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shelfcast.operators.autocorrelation import autocorrelation


@pytest.mark.parametrize("longest", [None, 40])
def test_autocorrelations_solve_their_equations(spark, longest):
    rng = np.random.default_rng(2)
    series = {(1, "A"): np.tile([5, 1, 0, 2, 8, 9, 4], 20) + rng.normal(size=140), (1, "B"): np.cumsum(rng.normal(size=60)) + 1e6,
              (2, "A"): rng.normal(size=9), (2, "B"): np.array([3.0, 4.0]), (3, "A"): np.full(12, 0.1), (3, "B"): np.array([7.0])}
    start = dt.date(2022, 1, 1)
    rows = [(*key, start + dt.timedelta(days=i // 2), i, float(v)) for key, x in series.items() for i, v in enumerate(x)]
    df = spark.createDataFrame(rows[::-1], "store_nbr long, family string, date date, id long, sales double")
    got = {(r.store_nbr, r.family, r.lag): (r.acf, r.pacf) for r in autocorrelation(df, ["store_nbr", "family"], ["date", "id"], "sales", 28, longest).collect()}
    assert len(got) == sum(min(28, len(x) - 1) for x in series.values())
    for key, x in series.items():
        d = x - x.mean()
        r = [1.0] + [float(d[k:] @ d[:-k] / (d @ d)) for k in range(1, min(29, len(x)))] if len(x) > 1 and x.min() < x.max() else None
        for k in range(1, min(29, len(x))):
            if r is None:
                assert got[(*key, k)] == (None, None)
                continue
            system = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            assert got[(*key, k)] == pytest.approx((r[k], np.linalg.solve(system, np.array(r[1:k + 1]))[-1]), abs=1e-6)
