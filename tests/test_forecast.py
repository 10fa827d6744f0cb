"""Forecast laws: calendars are exact, intervals bracket the point forecast, components add up,
and a planted trend plus yearly season is recovered for many series at once."""
import datetime as dt
import math

from pyspark.sql import functions as F

from modaflow.operators.forecast import forecast_components, forecast_fit, forecast_predict
from modaflow.plans.forecasting import backtest, forecast_calendar


def _series(spark, keys=("a", "b", "c"), months=48):
    rows = []
    for j, key in enumerate(keys):
        for i in range(months):
            d = dt.date(2020 + i // 12, i % 12 + 1, 1)
            y = 100 + 10 * j + 2.0 * i + 15 * math.sin(2 * math.pi * (i % 12) / 12)
            rows.append((key, d, y))
    return spark.createDataFrame(rows, "k string, ds date, y double")


def test_calendar_month_ends(spark):
    s = spark.createDataFrame([(dt.date(2001, 7, 1), 1.0), (dt.date(2001, 8, 1), 2.0)], "ds date, y double")
    fut = sorted(r["ds"] for r in forecast_calendar(s).where("futuro").collect())
    assert [str(d) for d in fut] == ["2001-08-31", "2001-09-30", "2001-10-31", "2001-11-30", "2001-12-31",
                                     "2002-01-31"]
    starts = sorted(r["ds"] for r in forecast_calendar(s, anchor="month_start").where("futuro").collect())
    assert str(starts[0]) == "2001-09-01" and str(starts[-1]) == "2002-02-01"


def test_many_series_recover_signal(spark):
    s = _series(spark)
    models = forecast_fit(s, ["k"])
    assert models.count() == 3
    pred = forecast_predict(models, forecast_calendar(s, ["k"]), ["k"]).join(s, ["k", "ds"])
    worst = pred.agg(F.max(F.abs(F.col("yhat") - F.col("y")) / F.col("y"))).first()[0]
    assert worst < 0.05
    assert pred.where("yhat_lower > yhat OR yhat_upper < yhat").count() == 0


def test_components_add_up(spark):
    s = _series(spark, keys=("a",))
    models = forecast_fit(s, ["k"])
    cal = forecast_calendar(s, ["k"])
    comp = forecast_components(models, cal, ["k"]).join(
        forecast_predict(models, cal, ["k"]).select("k", "ds", F.col("yhat").alias("p")), ["k", "ds"])
    assert comp.where(F.abs(F.col("trend") + F.col("yearly") - F.col("p")) > 1e-9 * F.abs(F.col("p"))).count() == 0


def test_short_series_get_no_model(spark):
    s = spark.createDataFrame([("a", dt.date(2020, 1, 1), 1.0)], "k string, ds date, y double")
    assert forecast_fit(s, ["k"]).count() == 0


def test_backtest_errors(spark):
    out = backtest(_series(spark, keys=("a",)).drop("k")).collect()
    assert len(out) == 6
    for r in out:
        assert math.isfinite(r["yhat"]) and abs(r["erro_abs"] - abs(r["y"] - r["yhat"])) < 1e-9


def test_interval_covers_held_out_months_of_short_and_long_series(spark):
    """On planted trend + season + noise series, about 80% of the six held-out months fall inside the band; somewhat fewer where
    the history is under two years."""
    import random
    rng = random.Random(7)
    rows = []
    lengths = {6: 0.55, 9: 0.5, 12: 0.6, 18: 0.65, 24: 0.7, 36: 0.7, 48: 0.7}
    for months in lengths:
        for k in range(40):
            for i in range(months + 6):
                at = i + k
                y = 1000 + 5 * i + 80 * math.sin(2 * math.pi * (at % 12) / 12) + rng.gauss(0, 40)
                rows.append((f"{months} {k}", months, dt.date(2018 + at // 12, at % 12 + 1, 1), y, i >= months))
    df = spark.createDataFrame(rows, "k string, months int, ds date, y double, held boolean").repartition(4)
    models = forecast_fit(df.where("NOT held"), ["k"])
    pred = forecast_predict(models, df.where("held"), ["k"])
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    found = {r.months: r.share for r in pred.groupBy("months").agg(F.avg(inside.cast("double")).alias("share")).collect()}
    assert all(lowest <= found[months] <= 0.95 for months, lowest in lengths.items()), found


def test_forecast_jobs_keep_their_dates_and_laws(spark, data_dir):
    import os

    from modaflow import jobs
    tables = os.path.join(data_dir, "sf0.001")
    for job, by in ((jobs.revenue_forecast_by_category, ["categoria"]), (jobs.revenue_forecast_by_state, ["estado"]),
                    (jobs.market_revenue_forecast, []), (jobs.revenue_forecast_month_starts, [])):
        rows = job(spark, tables).toPandas()
        day, value, low, high = rows.columns[len(by):]
        assert len(rows) and rows.notna().all().all() and (rows[low] <= rows[value]).all() and (rows[value] <= rows[high]).all()
        for _, series in rows.groupby(by) if by else [(None, rows)]:
            dates = sorted(series[day])
            assert len(set(dates)) == len(dates) >= 8
            ahead = dates[-6:]
            month = [d.year * 12 + d.month for d in ahead]
            assert month == list(range(month[0], month[0] + 6))
            first_of_month = job is jobs.revenue_forecast_month_starts
            assert all(d.day == 1 if first_of_month else (d + dt.timedelta(days=1)).day == 1 for d in ahead)


def test_a_mistyped_year_does_not_stop_the_fit(spark):
    from modaflow.operators.forecast import forecast_fit
    rows = [(f"{year}-{month:02d}-01", 100.0 + month) for year in (1021, 2023, 2024, 9999) for month in range(1, 13)]
    series = spark.createDataFrame(rows, "ds string, y double").selectExpr("CAST(ds AS date) AS ds", "y")
    assert str(forecast_fit(series).first().t0) == "1021-01-01"
