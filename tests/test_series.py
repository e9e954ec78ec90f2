"""Series of different spans, repeated days and runs without sales, on rows made for the test."""

from __future__ import annotations

from datetime import date

from shelfcast.operators.windows import fill_days
from shelfcast.plans.series import zero_runs


def test_each_series_is_filled_over_its_own_days(spark):
    rows = [(1, "a", date(2024, 1, 1), 4.0, 1), (1, "a", date(2024, 1, 4), 99.0, 2), (1, "a", date(2024, 1, 4), 10.0, 3),
            (1, "A", date(2024, 3, 1), 0.0, 4), (2, "a", date(2023, 12, 31), 1.0, 5), (2, "a", date(2024, 1, 1), 2.0, 6)]
    df = spark.createDataFrame(rows, "store_nbr long, family string, date date, sales double, id long")
    found = sorted(map(tuple, fill_days(df, ("store_nbr", "family"), "date", "sales", newest="id").collect()))
    assert found == [(1, "A", date(2024, 3, 1), 0.0, False), (1, "a", date(2024, 1, 1), 4.0, False), (1, "a", date(2024, 1, 2), 6.0, True),
                     (1, "a", date(2024, 1, 3), 8.0, True), (1, "a", date(2024, 1, 4), 10.0, False),
                     (2, "a", date(2023, 12, 31), 1.0, False), (2, "a", date(2024, 1, 1), 2.0, False)]


def test_runs_without_sales_end_at_a_sale_only(spark):
    sales = [0, 0, 3, 0, 5, 0, 0]
    rows = [(i, 1, "a", date(2024, 1, 1 + 2 * i), float(s), None if i < 3 else float(i)) for i, s in enumerate(sales)]
    df = spark.createDataFrame(rows, "id long, store_nbr long, family string, date date, sales double, sales_roll_mean_28 double")
    found = sorted((r["first_id"], r["last_date"].day, r["rows"], r["ongoing"], r["usual_sales"]) for r in zero_runs(df).collect())
    assert found == [(0, 3, 2, False, None), (3, 7, 1, False, 3.0), (5, 13, 2, True, 5.0)]
