"""Sales drivers against a regression with one explicit constant per series."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.plans.drivers import DRIVER_ROWS_SQL, DRIVERS, sales_drivers, sales_drivers_at
from tests.compare import duckdb_over

SCHEMA = "store_nbr long, family string, log_sales double, " + ", ".join(f"{d} double" for d in DRIVERS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_equal_a_regression_with_a_constant_per_series(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = duckdb_over(root).execute(DRIVER_ROWS_SQL).df()
    series = rows.groupby(["store_nbr", "family"]).ngroup().to_numpy()
    trend = rows["trend"] - rows["trend"].min()
    x = np.column_stack([rows.assign(trend=trend)[list(DRIVERS)].to_numpy(float), np.eye(series.max() + 1)[series]])
    y = rows["log_sales"].to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(((y - x @ effects) ** 2).sum() / (len(y) - x.shape[1]) * inverse.diagonal())
    found = sales_drivers_at(spark, root).collect()
    assert [r.driver for r in found] == list(DRIVERS) and {r.rows for r in found} == {len(y)}
    assert [r.effect for r in found] == pytest.approx(effects[:7].tolist(), rel=1e-6, abs=1e-9)
    assert [r.std_error for r in found] == pytest.approx(errors[:7].tolist(), rel=1e-6)


def test_no_effects_when_drivers_cannot_be_told_apart(spark):
    rng = np.random.default_rng(5)
    values = rng.random((60, 8))
    values[:, 7] = 2 * values[:, 6] + 1  # the trend follows the oil price
    dependent = spark.createDataFrame([(i % 3, "a", *map(float, v)) for i, v in enumerate(values)], SCHEMA)
    few = spark.createDataFrame([(1, "a", *map(float, v)) for v in rng.random((8, 8))], SCHEMA)
    for rows, count in ((dependent, 60), (few, 8), (few.limit(0), 0)):
        assert [tuple(r)[1:] for r in sales_drivers(rows).collect()] == [(None, None, count)] * 7
