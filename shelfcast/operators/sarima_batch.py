"""Seasonal ARIMA fits for many series at once.

The likelihood of one short series is far cheaper than the Python steps that
compute it.  Here every step works on all series of a batch together, and one
simplex search moves a simplex per series.  Model, likelihood and stopping rule
are those of ``operators/sarima.py``, which fits a single series.

The search needs only the likelihood's value.  With a diffuse start that is the
exact likelihood of the moving average that the autoregression leaves, which a
few recursions over time give (see ``Shocks``); the Kalman filter runs once, for
the state from which forecasts start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.sarima import FORECAST_FIELDS, _fit_partitions, difference

SEASON = 7
# Elements of the state: the expanded lag polynomials reach back a season and a day.
STATE = SEASON + 2
FAILED = 1e300
BATCH = 512
# Steps of the conditional search that finds where the exact one starts.
STARTING_STEPS = 200
# Size of a simplex whose points are one.
COLLAPSED = 1e-9


def polynomials(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lag polynomials of every row (phi, theta, Phi, Theta), with a leading 1 and ``STATE`` coefficients."""
    phi, theta, sphi, stheta = params.T
    ar, ma = np.zeros((2, len(params), STATE))
    ar[:, 0] = ma[:, 0] = 1
    ar[:, 1], ar[:, SEASON], ar[:, SEASON + 1] = -phi, -sphi, phi * sphi
    ma[:, 1], ma[:, SEASON], ma[:, SEASON + 1] = theta, stheta, theta * stheta
    return ar, ma


class Changes:
    """Differenced series of several lengths, one per row, longest first."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        # Number of series that have a value at each step.
        self.running = (lengths[:, None] > np.arange(values.shape[1])).sum(0)

    @classmethod
    def of(cls, series: Sequence[np.ndarray]) -> Changes:
        lengths = np.array([len(w) for w in series])
        values = np.zeros((len(series), lengths.max(initial=0)))
        for row, w in zip(values, series):
            row[:len(w)] = w
        return cls(values, lengths)

    def filtered(self, params: np.ndarray, diffuse: float = 1e6) -> tuple[np.ndarray, np.ndarray]:
        """Negative concentrated log-likelihood of each series, and the expected state after its last value."""
        ar, load = polynomials(params)
        count = len(params)
        move = np.zeros((count, STATE, STATE)) + np.eye(STATE, k=1)
        move[:, :STATE - 1, 0] -= ar[:, 1:]
        turned, shocks = move.transpose(0, 2, 1), load[:, :, None] * load[:, None, :]
        state, cov = np.zeros((count, STATE)), np.zeros((count, STATE, STATE)) + np.eye(STATE) * diffuse
        gain, f, log_f, squares = np.zeros((count, STATE)), np.ones(count), np.zeros(count), np.zeros(count)
        open_, failed = np.arange(count), np.zeros(count, bool)
        for t, m in enumerate(self.running):
            if len(open_) and open_[-1] >= m:
                open_ = open_[open_ < m]
            if len(open_):  # a covariance that has settled isn't updated any more
                own = cov[open_]
                first = own[:, 0, 0]
                bad = ~(np.isfinite(first) & (first > 0))
                failed[open_[bad]] = True
                f[open_] = first = np.where(bad, 1, first)
                column = own[:, :, 0]
                gain[open_] = (move[open_] @ (column / first[:, None])[:, :, None])[:, :, 0]
                following = move[open_] @ (own - column[:, :, None] * own[:, None, 0] / first[:, None, None]) @ turned[open_] + shocks[open_]
                settled = bad | ((np.abs(following - own).max((1, 2)) <= 1e-12 * np.abs(following).max((1, 2))) if t > STATE else bad)
                cov[open_] = following
                open_ = open_[~settled]
            v = self.values[:m, t] - state[:m, 0]
            if t >= STATE:
                log_f[:m] += np.log(f[:m])
                squares[:m] += v * v / f[:m]
            following = gain[:m] * v[:, None]
            following[:, :-1] += state[:m, 1:] - ar[:m, 1:] * state[:m, :1]
            state[:m] = following
        n = self.lengths - STATE
        fine = ~failed & np.isfinite(squares) & (squares > 0) & (n > 0)
        value = 0.5 * (n * (np.log(2 * np.pi * np.where(fine, squares, 1) / np.maximum(n, 1)) + 1) + log_f)
        return np.where(fine, value, FAILED), state


class Shocks:
    """Likelihoods of differenced series from their shocks; a column per series, all ending on the last row."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths

    @classmethod
    def of(cls, changes: Changes, rows: np.ndarray) -> Shocks:
        lengths = changes.lengths[rows]
        values = np.zeros((SEASON + 1 + lengths.max(initial=0), len(rows)))
        for i, (row, n) in enumerate(zip(rows, lengths)):
            values[len(values) - n:, i] = changes.values[row, :n]
        return cls(values, lengths)

    def pick(self, rows: np.ndarray) -> Shocks:
        """The series of some ascending columns."""
        return self if len(rows) == len(self.lengths) else Shocks(self.values.take(rows, 1), self.lengths[rows])

    def moving_average(self, params: np.ndarray, skipped: int) -> np.ndarray:
        """What the autoregression leaves of each series; zero up to its first ``skipped`` values."""
        phi, _, sphi, _ = params.T
        w, back = self.values, SEASON + 1
        x = w[back:] - phi * w[back - 1:-1]
        x -= sphi * (w[1:-SEASON] - phi * w[:-back])
        first = len(x) - self.lengths + skipped
        shared = first.max(initial=0)
        x[:shared][np.arange(shared)[:, None] < first] = 0
        return x

    def conditional(self, params: np.ndarray) -> np.ndarray:
        """Log of the mean squared residual times their number, with shocks before the start at zero."""
        e = undo_moving_average(self.moving_average(params, SEASON + 1), params[:, 1], params[:, 3])
        squares, n = np.einsum("ti,ti->i", e, e), self.lengths - SEASON - 1
        fine = np.isfinite(squares) & (squares > 0)
        return np.where(fine, n * np.log(np.where(fine, squares, 1) / n), FAILED)

    def exact(self, params: np.ndarray) -> np.ndarray:
        """Negative concentrated log-likelihood of each series, given its first ``STATE`` values.

        The shocks before these values end are unknown.  They act like free
        values in the ``SEASON + 1`` places before the moving average starts,
        so least squares over the responses to such values leaves the shocks'
        squares, and the determinant of its matrix completes the likelihood.
        """
        count, free, n = len(params), SEASON + 1, self.lengths - STATE
        # A moving average has the same likelihood with the inverse coefficient, whose recursion doesn't grow.
        theta, stheta = (np.where(np.abs(c) > 1, 1 / np.where(c == 0, 1, c), c) for c in (params[:, 1], params[:, 3]))
        x = self.moving_average(params, STATE)
        both = np.zeros((len(x), 2, count))
        both[:, 0] = x
        both[len(x) - n - free, 1, np.arange(count)] = 1
        both = undo_moving_average(both, theta, stheta)
        e, response = both[:, 0], both[:, 1]
        products, matrix = np.empty((count, free)), np.empty((count, free, free))
        for i in range(free):
            late = response[:len(x) - i]
            products[:, i] = np.einsum("ti,ti->i", e[i:], late)
            matrix[:, 0, i] = matrix[:, i, 0] = np.einsum("ti,ti->i", response[i:], late)
        ends = response[:-free - 1:-1].T
        for i in range(1, free):  # responses one step later lose their last value
            matrix[:, i, 1:] = matrix[:, i - 1, :-1] - ends[:, i - 1, None] * ends[:, :-1]
        squares = np.einsum("ti,ti->i", e, e)
        fine = np.isfinite(squares) & np.isfinite(matrix).all((1, 2)) & (n > 0)
        matrix[~fine], products[~fine] = np.eye(free), 0
        squares = squares - (products * np.linalg.solve(matrix, products[:, :, None])[:, :, 0]).sum(1)
        sign, log_size = np.linalg.slogdet(matrix)
        fine &= (squares > 0) & (sign > 0)
        value = 0.5 * (n * (np.log(2 * np.pi * np.where(fine, squares, 1) / np.maximum(n, 1)) + 1) + log_size)
        return np.where(fine, value, FAILED)


def undo_moving_average(x: np.ndarray, theta: np.ndarray, stheta: np.ndarray) -> np.ndarray:
    """Shocks behind ``x`` (time first, series last), all zero before it starts; works in place."""
    for t in range(SEASON, len(x), SEASON):
        x[t:t + SEASON] -= stheta * x[t - SEASON:t][:len(x) - t]
    step = np.empty_like(x[0])
    for before, now in zip(x[:-1], x[1:]):
        np.multiply(before, theta, out=step)
        np.subtract(now, step, out=now)
    return x


def search(objective: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray, step: float, tol: float = 1e-10, max_iter: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Nelder-Mead search for every row of ``start``; ``objective`` takes row numbers and points.

    Gives the best point of each row and whether its search came to an end.
    """
    count, n = start.shape
    simplex = start[:, None] + np.concatenate([np.zeros((1, n)), np.eye(n) * step])
    every = np.arange(count)
    values = np.stack([objective(every, simplex[:, i]) for i in range(n + 1)], 1)
    left = every
    for _ in range(max_iter):
        order = np.argsort(values[left], 1)
        simplex[left], values[left] = np.take_along_axis(simplex[left], order[:, :, None], 1), np.take_along_axis(values[left], order, 1)
        apart = np.abs(values[left, -1] - values[left, 0]) > tol * (np.abs(values[left, 0]) + tol)
        # Once a simplex is a point, only rounding keeps its values apart.
        left = left[apart & (np.abs(simplex[left] - simplex[left, :1]).max((1, 2)) > COLLAPSED)]
        if not len(left):
            break
        best, second, last = values[left, 0], values[left, -2], values[left, -1]
        centre, worst = simplex[left, :-1].mean(1), simplex[left, -1]
        reflected = 2 * centre - worst
        fr = objective(left, reflected)
        point, value = reflected.copy(), fr.copy()
        further, inside = fr < best, fr >= second
        other = np.where(further[:, None], 3 * centre - 2 * worst, 0.5 * (centre + np.where((fr >= last)[:, None], worst, reflected)))
        again = np.flatnonzero(further | inside)
        fo = np.full(len(left), np.inf)
        if len(again):
            fo[again] = objective(left[again], other[again])
        better = (further & (fo < fr)) | (inside & (fo < np.minimum(fr, last)))
        point[better], value[better] = other[better], fo[better]
        shrunk = inside & ~better
        kept = left[~shrunk]
        simplex[kept, -1], values[kept, -1] = point[~shrunk], value[~shrunk]
        if shrunk.any():
            rows = left[shrunk]
            simplex[rows, 1:] = simplex[rows, :1] + 0.5 * (simplex[rows, 1:] - simplex[rows, :1])
            for i in range(1, n + 1):
                values[rows, i] = objective(rows, simplex[rows, i])
    ended = np.ones(count, bool)
    ended[left] = False
    return simplex[every, values.argmin(1)], ended


def fit_and_forecast(series: Sequence[np.ndarray], steps: Sequence[int], exact: bool = True) -> tuple[list[np.ndarray], np.ndarray]:
    """Forecasts of each series for its number of steps, and whether its search came to an end."""
    order = np.argsort([-len(y) for y in series], kind="stable")
    changes = Changes.of([difference(series[i], 1, 1, SEASON) for i in order])
    params, ended = np.zeros((len(series), 4)), np.ones(len(series), bool)
    flat = np.array([np.allclose(w[:n], w[0]) if n else True for w, n in zip(changes.values, changes.lengths)])
    rows = np.flatnonzero((changes.lengths >= 2 * SEASON + 3) & ~flat)
    if len(rows):
        own = Shocks.of(changes, rows)
        # Beyond invertible coefficients this search can creep on for thousands of steps; a start for the exact one needn't end.
        params[rows], ended[rows] = search(lambda at, x: own.pick(at).conditional(x), params[rows], 0.1, max_iter=STARTING_STEPS if exact else 5000)
        if exact:
            params[rows], ended[rows] = search(lambda at, x: own.pick(at).exact(x), params[rows], 0.05)
    _, state = changes.filtered(params)
    ar, _ = polynomials(params)
    result: list[np.ndarray] = [np.zeros(0)] * len(series)
    ahead = np.zeros((len(series), max(steps, default=0)))
    for k in range(ahead.shape[1]):
        ahead[:, k] = state[:, 0]
        state = np.pad(state[:, 1:], ((0, 0), (0, 1))) - np.pad(ar[:, 1:], ((0, 0), (0, 1))) * state[:, :1]
    for row, i in enumerate(order):
        known = list(np.asarray(series[i], float)[-SEASON - 1:])
        for change in ahead[row, :steps[i]]:  # undoes both differences
            known.append(change + known[-1] + known[-SEASON] - known[-SEASON - 1] if len(known) > SEASON else change + known[-1])
        result[i] = np.array(known[len(known) - steps[i]:])
    return result, ended[np.argsort(order)]


def batched_forecasts(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, cutoff, min_fit_rows: int, exact: bool = True) -> DataFrame:
    """Forecasts of every series' rows after ``cutoff`` from its rows up to it: keys, ``step``, ``date``, ``actual``, ``forecast``, ``converged``.

    Rows count as consecutive steps whatever the calendar gaps.  Series with
    fewer than ``min_fit_rows`` fit rows, or no later ones, give no output.
    """
    row = F.struct(*order, F.col(value).cast("double").alias("y"), (F.col("date") <= cutoff).alias("fit"))
    # The fits need processors while the rows are few, so the number of tasks is set here.
    grouped = df.repartition(_fit_partitions(df), *keys).groupBy(*keys).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    ready = (F.size(F.filter("rows", lambda r: r["fit"])) >= max(min_fit_rows, SEASON + 1)) & F.exists("rows", lambda r: ~r["fit"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                part = batch.slice(first, BATCH)
                cells = part.column("rows").flatten()
                y, fit = cells.field("y").to_numpy(zero_copy_only=False), cells.field("fit").to_numpy(zero_copy_only=False)
                cuts = part.column("rows").offsets.to_numpy() - part.column("rows").offsets[0].as_py()
                spans = list(zip(cuts[:-1], cuts[1:]))
                steps = [int((~fit[a:b]).sum()) for a, b in spans]
                forecasts, converged = fit_and_forecast([y[a:b][fit[a:b]] for a, b in spans], steps, exact)
                later, own = np.flatnonzero(~fit), np.repeat(np.arange(len(part)), steps)
                yield pa.RecordBatch.from_arrays([
                    *[part.column(k).take(pa.array(own)) for k in keys], pa.array(np.concatenate([np.arange(1, n + 1) for n in steps]), pa.int32()),
                    cells.field("date").take(pa.array(later)), pa.array(y[later]), pa.array(np.concatenate(forecasts)), pa.array(converged[own])], names)

    fields = [df.schema[k] for k in keys] + FORECAST_FIELDS
    names = [f.name for f in fields] + ["converged"]
    return grouped.where(ready).mapInArrow(run, StructType(fields).add("converged", "boolean"))
