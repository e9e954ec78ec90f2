"""shelfcast: retail demand analytics on Spark.

Loads and cleans the daily retail tables (sales history, forecast days, stores,
oil prices, holidays, store traffic), profiles and explores them, builds
calendar, holiday, price, lag and rolling features per store and product
family, scores baseline, seasonal ARIMA and boosted-tree forecasts on a shared
time holdout, and writes summary reports.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

from shelfcast.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
