"""Trend plus yearly seasonality forecasting for many monthly series at once.

The model is the additive one of Taylor and Letham, "Forecasting at Scale"
(The American Statistician 72(1), 2018): ``y(t) = g(t) + s(t) + noise`` with a
piecewise-linear trend ``g`` (changepoints in the first 80% of history, a
Laplace prior on slope changes) and a yearly Fourier series ``s`` (period
365.25 days, Normal prior), no weekly or daily terms. It is fitted here by
penalized least squares: the Laplace prior by iteratively reweighted ridge,
intercept and slope unpenalized. A short history gets fewer seasonal terms and
changepoints, as it could otherwise be matched exactly and show no noise. The 80%
interval is a normal approximation: noise per point left after the fitted
parameters, the uncertainty of the trend line, and trend variance that grows with
the distance beyond the history. Results are therefore close in spirit to, but not
equal to, a sampling-based fit.

Fitting is the only step that runs Python: each series is one group of
``applyInPandas`` (a series is a few hundred monthly rows at most), and the
result is one coefficient row per series. Prediction is pure Spark SQL over
the coefficient arrays, so calendars of any size are scored in the JVM.
"""
from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 365.25
MONTHS = 12
SHORT_SLOPE_PRIOR = 0.02
Z80 = 1.2815515655446004  # standard normal quantile at 0.9: two-sided 80% interval

MODEL_FIELDS = (
    "t0 date, t_scale double, y_scale double, slope double, intercept double, "
    "changepoints array<double>, deltas array<double>, fourier_cos array<double>, "
    "fourier_sin array<double>, sigma double, level_var double, level_slope_cov double, slope_var double, "
    "t_last double, delta_scale double, n_obs bigint"
)


def _design(t: np.ndarray, days: np.ndarray, cps: np.ndarray, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - s, 0.0) for s in cps]
    for n in range(1, order + 1):
        cols.append(np.cos(2.0 * np.pi * n * days / YEAR_DAYS))
    for n in range(1, order + 1):
        cols.append(np.sin(2.0 * np.pi * n * days / YEAR_DAYS))
    return np.column_stack(cols)


def fit_series(ds: pd.Series, y: pd.Series, n_changepoints: int = 25, changepoint_range: float = 0.8,
               changepoint_prior: float = 0.05, seasonality_prior: float = 10.0,
               fourier_order: int = 10, iterations: int = 50) -> dict | None:
    """Fits one series; returns the coefficient record, or None with under two points."""
    # Days rather than nanoseconds: a mistyped year such as 1021 or 9999 is still a date.
    days = [np.nan if pd.isna(d) else float(np.datetime64(str(d)[:10], "D").astype(int)) for d in ds]
    frame = pd.DataFrame({"day": days, "y": pd.to_numeric(pd.Series(y).reset_index(drop=True), errors="coerce")})
    frame = frame.dropna().sort_values("day")
    if len(frame) < 2:
        return None
    epoch_days = frame["day"].to_numpy(dtype=float)
    t0 = epoch_days[0]
    t_scale = epoch_days[-1] - t0
    if t_scale <= 0:
        return None
    t = (epoch_days - t0) / t_scale
    yv = frame["y"].to_numpy(dtype=float)
    y_scale = float(np.max(np.abs(yv))) or 1.0
    ys = yv / y_scale

    n = len(t)
    fourier_order = max(0, min(fourier_order, (n - 4) // 6))
    hist = int(np.floor(n * changepoint_range))
    n_cp = max(0, min(n_changepoints, hist - 1, (n - 4) // 2))
    cps = t[np.round(np.linspace(0, hist - 1, n_cp + 1)).astype(int)[1:]] if n_cp > 0 else np.array([])
    X = _design(t, epoch_days, cps, fourier_order)
    n_f = 2 * fourier_order
    idx_cp = slice(2, 2 + len(cps))

    sigma2 = max(float(np.var(ys)), 1e-4)
    beta = np.zeros(X.shape[1])
    for _ in range(iterations):
        pen = np.zeros(X.shape[1])
        delta = beta[idx_cp]
        # Laplace(0, b) as a reweighted ridge: weight sigma^2 / (b * |delta|).
        pen[idx_cp] = sigma2 / (changepoint_prior * np.maximum(np.abs(delta), 1e-6))
        pen[2 + len(cps):] = sigma2 / seasonality_prior ** 2
        if n < MONTHS:  # within a year, a slope cannot be told from the season
            pen[1] = sigma2 / SHORT_SLOPE_PRIOR ** 2
        A = X.T @ X + np.diag(pen) + 1e-9 * np.eye(X.shape[1])
        new = np.linalg.solve(A, X.T @ ys)
        resid = ys - X @ new
        free = max(n - float(np.trace(np.linalg.solve(A, X.T @ X))), 1.0)
        sigma2 = max(float(resid @ resid) / free, 1e-6)
        if np.max(np.abs(new - beta)) < 1e-10:
            beta = new
            break
        beta = new

    # Few free points make the noise itself uncertain (Student's t), and under a year part of the season is unseen.
    widen = (1.0 + 0.66 / free + 0.9 / free ** 2) * np.sqrt(max(1.0, MONTHS / n))
    spread = sigma2 * (widen * y_scale) ** 2
    line = np.linalg.inv(A)[:2, :2] * spread
    deltas = beta[idx_cp]
    return {
        "t0": np.datetime64(int(t0), "D").item(),
        "t_scale": float(t_scale),
        "y_scale": y_scale,
        "slope": float(beta[1]),
        "intercept": float(beta[0]),
        "changepoints": [float(s) for s in cps],
        "deltas": [float(d) for d in deltas],
        "fourier_cos": [float(v) for v in beta[2 + len(cps):2 + len(cps) + fourier_order]],
        "fourier_sin": [float(v) for v in beta[2 + len(cps) + fourier_order:2 + len(cps) + n_f]],
        "sigma": float(np.sqrt(spread * (1.0 + n_f / n))),
        "level_var": float(line[0, 0]),
        "level_slope_cov": float(line[0, 1]),
        "slope_var": float(line[1, 1]),
        "t_last": 1.0,
        "delta_scale": float(np.mean(np.abs(deltas))) if len(deltas) else 0.0,
        "n_obs": n,
    }


def forecast_fit(series: DataFrame, by: Sequence[str] = (), ds: str = "ds", y: str = "y",
                 fourier_order: int = 10) -> DataFrame:
    """One coefficient row per series (``by`` columns plus :data:`MODEL_FIELDS`).

    Series with fewer than two points get no row.
    """
    keys = list(by)
    clash = set(keys) & {f.split(" ")[0] for f in MODEL_FIELDS.split(", ")}
    if clash:
        raise ValueError(f"series keys {sorted(clash)} clash with model fields")
    data = series.select(*keys, F.col(ds).cast("date").alias("ds"), F.col(y).cast("double").alias("y"))
    if not keys:
        data = data.withColumn("_serie", F.lit(0))
        grouping = ["_serie"]
    else:
        grouping = keys
    key_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                           for f in data.schema.fields if f.name in grouping)
    schema = f"{key_fields}, {MODEL_FIELDS}"

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        record = fit_series(pdf["ds"], pdf["y"], fourier_order=fourier_order)
        if record is None:
            return pd.DataFrame(columns=grouping + [f.split(" ")[0] for f in MODEL_FIELDS.split(", ")])
        row = {k: pdf[k].iloc[0] for k in grouping}
        row.update(record)
        return pd.DataFrame([row])

    # Ship this module's code with the function, so executors need no install of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    models = data.groupBy(*grouping).applyInPandas(fit_group, schema)
    return models.drop("_serie") if not keys else models


def _components(ds: Column) -> tuple[Column, Column, Column]:
    """Trend, yearly and horizon expressions for a model row joined to a date column."""
    t = F.datediff(ds, F.col("t0")).cast("double") / F.col("t_scale")
    hinge = F.aggregate(
        F.zip_with("changepoints", "deltas", lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0), lambda acc, x: acc + x)
    trend = (F.col("intercept") + F.col("slope") * t + hinge) * F.col("y_scale")
    days = F.datediff(ds, F.lit("1970-01-01").cast("date")).cast("double")
    order = F.size("fourier_cos")
    terms = F.transform(
        F.sequence(F.lit(1), F.greatest(order, F.lit(1))),
        lambda n: F.when(n <= order,
                         F.get(F.col("fourier_cos"), n - 1) * F.cos(2 * np.pi * n * days / YEAR_DAYS)
                         + F.get(F.col("fourier_sin"), n - 1) * F.sin(2 * np.pi * n * days / YEAR_DAYS))
        .otherwise(F.lit(0.0)))
    yearly = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) * F.col("y_scale")
    horizon = F.greatest(t - F.col("t_last"), F.lit(0.0))
    return trend, yearly, horizon


def forecast_predict(models: DataFrame, calendar: DataFrame, by: Sequence[str] = (), ds: str = "ds",
                     interval_width: float = 0.8) -> DataFrame:
    """``yhat`` with its interval for every calendar date of every modelled series."""
    z = Z80 if abs(interval_width - 0.8) < 1e-12 else _normal_quantile(0.5 + interval_width / 2)
    joined = _join_models(models, calendar, by)
    trend, yearly, horizon = _components(F.col(ds))
    # Future changepoints arrive at the historical rate with Laplace magnitudes of
    # the fitted mean size; their summed effect at horizon h has variance
    # rate * h^3 / 3 * E[delta^2], and E[delta^2] = 2 * scale^2 for a Laplace.
    rate = F.size("changepoints").cast("double") / F.lit(0.8)
    trend_var = (2.0 * rate * F.pow(horizon, 3) / 3.0) * F.pow(F.col("delta_scale") * F.col("y_scale"), 2)
    t = F.datediff(F.col(ds), F.col("t0")) / F.col("t_scale")
    line_var = F.col("level_var") + 2 * t * F.col("level_slope_cov") + t * t * F.col("slope_var")
    sd = F.sqrt(F.pow(F.col("sigma"), 2) + F.greatest(line_var, F.lit(0.0)) + trend_var)
    out = joined.withColumn("yhat", trend + yearly).withColumn("_sd", sd)
    return out.select(*by, ds, *[c for c in calendar.columns if c not in (*by, ds)],
                      "yhat", (F.col("yhat") - z * F.col("_sd")).alias("yhat_lower"),
                      (F.col("yhat") + z * F.col("_sd")).alias("yhat_upper"))


def forecast_components(models: DataFrame, calendar: DataFrame, by: Sequence[str] = (),
                        ds: str = "ds") -> DataFrame:
    """Trend and yearly parts of the forecast; they add up to ``yhat``."""
    joined = _join_models(models, calendar, by)
    trend, yearly, _ = _components(F.col(ds))
    out = joined.withColumn("trend", trend).withColumn("yearly", yearly)
    return out.select(*by, ds, "trend", "yearly", (F.col("trend") + F.col("yearly")).alias("yhat"))


def _join_models(models: DataFrame, calendar: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attaches each series' coefficient row to its calendar dates.

    With keys this is an equi-join on them (one model row per key, so nothing
    multiplies). Without keys there is exactly one model: its coefficients,
    a few dozen numbers, become literals, so no join is needed at all.
    """
    if by:
        return calendar.join(models, list(by))
    fields = [f.split(" ")[0] for f in MODEL_FIELDS.split(", ")]
    row = models.select(*fields).first()
    if row is None:
        return calendar.select("*", *[F.lit(None).cast(models.schema[f].dataType).alias(f) for f in fields]).where(
            F.lit(False))
    return calendar.select("*", *[F.lit(row[f]).cast(models.schema[f].dataType).alias(f) for f in fields])


def _normal_quantile(p: float) -> float:
    """Inverse standard normal CDF by bisection on erf (for non-default interval widths)."""
    from math import erf, sqrt
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * (1 + erf(mid / sqrt(2))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
