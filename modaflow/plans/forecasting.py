"""Monthly revenue forecasting: series, calendars and forecast tables.

``by=()`` is the shop's single series; any grouping columns fit every group
in parallel (one ``applyInPandas`` group per series).
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modaflow.operators.forecast import forecast_fit, forecast_predict
from modaflow.sources.sinks import materialize


def forecast_series(monthly: DataFrame, scale_factor: float = 10.0, value: str = "receita_liquida") -> DataFrame:
    """Month start ``ds`` and revenue ``y`` divided by ``scale_factor``; null months dropped."""
    return (monthly.where(F.col("ano").isNotNull() & F.col("mes").isNotNull())
            .select(F.make_date("ano", "mes", F.lit(1)).alias("ds"),
                    (F.col(value).cast("double") / scale_factor).alias("y")))


def monthly_series(df: DataFrame, date_col: str, value: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` per group and calendar month, as ``(*by, ds, y)``; null dates dropped.

    ``y`` is summed in decimal (or whatever ``value`` is) and converted to double last.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (df.where(F.col(date_col).isNotNull())
            .groupBy(*by, F.trunc(F.col(date_col).cast("date"), "month").alias("ds"))
            .agg(F.sum(v).alias("_y"))
            .select(*by, "ds", F.col("_y").cast("double").alias("y")))


def forecast_calendar(series: DataFrame, by: Sequence[str] = (), periods: int = 6,
                      anchor: str = "month_end") -> DataFrame:
    """History dates (``futuro`` false) plus ``periods`` future dates per series.

    ``month_end``: the last day of the latest history month and of the next
    ``periods - 1`` months. ``month_start``: the first day of each of the next
    ``periods`` months.
    """
    history = series.select(*by, "ds", F.lit(False).alias("futuro"))
    last = series.groupBy(*by).agg(F.max("ds").alias("_last"))
    if anchor == "month_end":
        steps = F.sequence(F.lit(0), F.lit(periods - 1))
        future = last.select(*by, "_last", F.explode(steps).alias("_i")).select(
            *by, F.last_day(F.add_months("_last", F.col("_i"))).alias("ds"))
    elif anchor == "month_start":
        steps = F.sequence(F.lit(1), F.lit(periods))
        future = last.select(*by, "_last", F.explode(steps).alias("_i")).select(
            *by, F.add_months(F.trunc("_last", "month"), F.col("_i")).alias("ds"))
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    return history.unionByName(future.withColumn("futuro", F.lit(True)))


def forecast(series: DataFrame, by: Sequence[str] = (), periods: int = 6, anchor: str = "month_end",
             fourier_order: int = 10) -> DataFrame:
    """Fit every series and predict its history and future dates: ``(*by, ds, futuro, yhat, ...)``.

    The series is materialized first: fit and calendar both read it, and it is
    tiny next to the fact table it is aggregated from.
    """
    series = materialize(series)
    models = forecast_fit(series, by, fourier_order=fourier_order)
    calendar = forecast_calendar(series, by, periods, anchor)
    return forecast_predict(models, calendar, by)


def revenue_forecast_table(series: DataFrame, by: Sequence[str] = (), periods: int = 6,
                           anchor: str = "month_end", names: tuple[str, str, str, str] = (
                               "data", "previsao_receita", "intervalo_inferior", "intervalo_superior"),
                           ) -> DataFrame:
    """The forecast in the warehouse's column names (``tabela_previsao`` by default)."""
    out = forecast(series, by, periods, anchor)
    d, p, lo, hi = names
    return out.select(*by, F.col("ds").alias(d), F.col("yhat").alias(p),
                      F.col("yhat_lower").alias(lo), F.col("yhat_upper").alias(hi))


def backtest(series: DataFrame, by: Sequence[str] = (), holdout: int = 6) -> DataFrame:
    """Hold out each series' last ``holdout`` months, fit the rest, and score the held-out months."""
    w = Window.partitionBy(*by).orderBy(F.desc("ds")) if by else Window.partitionBy(F.lit(0)).orderBy(F.desc("ds"))
    ranked = materialize(series.withColumn("_rank", F.row_number().over(w)))
    train = ranked.where(F.col("_rank") > holdout).drop("_rank")
    test = ranked.where(F.col("_rank") <= holdout).drop("_rank")
    models = forecast_fit(train, by)
    scored = forecast_predict(models, test, by)
    return scored.select(*by, "ds", "y", "yhat", F.abs(F.col("y") - F.col("yhat")).alias("erro_abs"))
