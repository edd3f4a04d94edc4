"""Runnable jobs: each takes a session and the folder of landed tables.

These are the entry points a scheduler calls.  Each reads the tables it needs
by name from ``tables_dir`` and returns the result as a lazy DataFrame; jobs
that persist tables write them under the session's output root (see
``peakcast.session.output_root``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peakcast.operators.cells import invalid_demand
from peakcast.plans import demand_reports as dr
from peakcast.plans import peak_reviews as pr
from peakcast.plans import watch_reports as wt
from peakcast.plans import weather_reports as wr
from peakcast.plans import forecast_feeds as ff
from peakcast.plans import features as fe
from peakcast.plans import validation as va
from peakcast.plans import classifier as cl
from peakcast.plans import forecaster as fc
from peakcast.plans import history as hi
from peakcast.session import cut_lineage, output_path, run_tag
from peakcast.sources import landed_text as lt
from peakcast.sources import sinks
from peakcast.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2018, 12, 31)


def _demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "demand_hourly")


def peak_days_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.peak_days_by_year(_demand(spark, tables_dir))


def top_hours_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.top_hours_by_year(_demand(spark, tables_dir))


def zone_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.zone_hourly_totals(_demand(spark, tables_dir))


def zone_peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.zone_peak_days(_demand(spark, tables_dir))


def coincident_peak_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.coincident_peak_share(_demand(spark, tables_dir))


def peak_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.peak_hour_histogram(_demand(spark, tables_dir))


def area_peak_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.area_peak_rank(_demand(spark, tables_dir))


def monthly_peak_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.monthly_peak_summary(_demand(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.weekday_hour_profile(_demand(spark, tables_dir))


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.year_bounds(_demand(spark, tables_dir))


def demand_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.demand_gap_report(_demand(spark, tables_dir))


def demand_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.demand_quantiles_approx(_demand(spark, tables_dir))


def demand_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.demand_revision_report(_demand(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.late_rows_report(_demand(spark, tables_dir))


def trailing_years(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return dr.trailing_years(_demand(spark, tables_dir), as_of)


def seasonal_naive_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.seasonal_naive_error(_demand(spark, tables_dir))


def forecast_horizon_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.forecast_horizon_frame(_demand(spark, tables_dir))


def label_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dr.label_peak_hours(_demand(spark, tables_dir))


def validate_demand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file row checks; invalid rows are set aside in ``demand_quarantine``."""
    demand = _demand(spark, tables_dir)
    sinks.write_table(invalid_demand(demand), output_path(spark, "demand_quarantine"))
    return dr.validate_demand_rows(demand)


def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_hourly")


def weather_hourly_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.weather_hourly_dedup(_weather(spark, tables_dir))


def weather_daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.weather_daily_max(_weather(spark, tables_dir))


def degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.degree_days(_weather(spark, tables_dir))


def weather_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.weather_flag_summary(_weather(spark, tables_dir))


def weather_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.weather_column_profile(_weather(spark, tables_dir))


def fill_weather_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.fill_weather_gaps(_weather(spark, tables_dir))


def area_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wr.area_weather_coverage(_demand(spark, tables_dir), _weather(spark, tables_dir),
                                    read_table(spark, tables_dir, "load_areas"))


DEFAULT_SNAPSHOT_DATE = dt.date(2018, 12, 1)
DEFAULT_RANGE_START = dt.datetime(2018, 11, 1, 0, 0)
DEFAULT_RANGE_END = dt.datetime(2018, 12, 31, 23, 0)


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_reports")


def _forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = ff.parse_forecast_reports(_reports(spark, tables_dir))
    return rows


def ingest_forecast_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the XML reports; write one snapshot per issue date and quarantine bad documents.

    Snapshots land in ``forecast_snapshots/issue_date=...``; only the issue
    dates parsed in this run are replaced.
    """
    parsed = cut_lineage(ff.parsed_reports(_reports(spark, tables_dir)))
    rows = cut_lineage(ff.report_rows(parsed))
    sinks.write_partitions(rows, output_path(spark, "forecast_snapshots"), ["issue_date"])
    sinks.write_table(ff.report_quarantine(parsed), output_path(spark, "forecast_quarantine"))
    return rows


def forecast_day_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's delivery days as rows of 24 hourly columns."""
    return ff.forecast_day_profiles(_reports(spark, tables_dir))


def forecast_report_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    check = cut_lineage(ff.forecast_report_check(_reports(spark, tables_dir)))
    sinks.write_table(check.where(~check["well_formed"]), output_path(spark, "forecast_check_quarantine"))
    return check


def forecast_hour_24_rolled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.forecast_hour_24_rolled(_forecast_rows(spark, tables_dir))


def latest_forecast_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed forecast snapshots into the ``current_forecast`` table of these sources."""
    from peakcast.sources.tables import table_path
    from peakcast.streaming.upsert import state_folder
    merged = cut_lineage(ff.latest_forecast_merge(_forecast_rows(spark, tables_dir)))
    sinks.write_table(merged, state_folder(output_path(spark, "current_forecast"), table_path(tables_dir, "forecast_reports")))
    return merged


def forecast_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.forecast_revision_spread(_forecast_rows(spark, tables_dir))


def read_forecast_snapshot(spark: SparkSession, tables_dir: str,
                           as_of: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    return ff.read_forecast_snapshot(_forecast_rows(spark, tables_dir), as_of)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ff.forecast_accuracy(_forecast_rows(spark, tables_dir), _demand(spark, tables_dir))


def _weather_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_forecasts")


def ingest_weather_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120 hourly local-time rows per valid response; invalid bodies are quarantined."""
    forecasts = _weather_forecasts(spark, tables_dir)
    sinks.write_table(ff.quarantined_forecasts(forecasts), output_path(spark, "weather_forecast_quarantine"))
    hourly = ff.upsample_weather(forecasts, read_table(spark, tables_dir, "weather_stations"))
    return hourly.drop("requested_at")


def weather_forecast_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts = _weather_forecasts(spark, tables_dir)
    sinks.write_table(ff.quarantined_forecasts(forecasts), output_path(spark, "weather_forecast_quarantine"))
    return ff.weather_forecast_check(forecasts)


def weather_api_range(spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_RANGE_START,
                      end: dt.datetime = DEFAULT_RANGE_END) -> DataFrame:
    return ff.weather_api_range(_weather_forecasts(spark, tables_dir), start, end)


DEFAULT_SCORING_DATE = dt.date(2018, 12, 1)


def _areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_areas")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_stations")


def hourly_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.hourly_training_table(_demand(spark, tables_dir), _weather(spark, tables_dir),
                                    _areas(spark, tables_dir))


def hourly_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.hourly_series_long(hourly_training_table(spark, tables_dir))


def daily_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.daily_training_table(_demand(spark, tables_dir), _weather(spark, tables_dir),
                                   _areas(spark, tables_dir))


def daily_scoring_table(spark: SparkSession, tables_dir: str,
                        as_of: dt.date | None = DEFAULT_SCORING_DATE) -> DataFrame:
    return fe.daily_scoring_table(_reports(spark, tables_dir), _weather_forecasts(spark, tables_dir),
                                  _stations(spark, tables_dir), _areas(spark, tables_dir), as_of)


def forecast_outlook(spark: SparkSession, tables_dir: str,
                     as_of: dt.date | None = DEFAULT_SCORING_DATE) -> DataFrame:
    return fe.forecast_outlook(_reports(spark, tables_dir), _weather_forecasts(spark, tables_dir),
                               _stations(spark, tables_dir), _areas(spark, tables_dir), as_of)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.stratified_folds(_daily_labels(spark, tables_dir))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.class_balance(daily_training_table(spark, tables_dir))


def _daily_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrow columns that folds and curves read, built once."""
    return cut_lineage(daily_training_table(spark, tables_dir).select("area_id", "date", "label", "demand_max"))


def _scored_by_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(va.with_folds(_daily_labels(spark, tables_dir)))


def roc_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.roc_by_fold(_scored_by_demand(spark, tables_dir)).select(
        "fold", "point", "threshold", "fpr", "tpr")


def fold_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.fold_auc(_scored_by_demand(spark, tables_dir))


def roc_on_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.roc_on_grid(_scored_by_demand(spark, tables_dir))


def mean_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.mean_roc(_scored_by_demand(spark, tables_dir))


def auc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the mean curve and spread of fold areas; the curve points are built once."""
    from peakcast.operators import roc
    points = cut_lineage(va.roc_by_fold(_scored_by_demand(spark, tables_dir)))
    aucs = va.fold_range(spark).join(roc.auc_from_points(points, ["fold"]), "fold", "left")
    return roc.curve_summary(roc.mean_curve(roc.roc_on_grid(points, ["fold"])), aucs.select("auc"))


def peak_day_weather_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.peak_day_weather_contrast(daily_training_table(spark, tables_dir))


def temperature_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return va.temperature_sensitivity(daily_training_table(spark, tables_dir))


def _train_daily_model(spark: SparkSession, tables_dir: str) -> tuple[cl.PeakModel, str]:
    """The daily classifier fitted on all history, and the folder where it was stored."""
    training = cut_lineage(daily_training_table(spark, tables_dir))
    model = cl.fit(training, fe.DAILY_FEATURES, cl.DAILY_PARAMS)
    return model, cl.save(spark, model, output_path(spark, "daily_model"))


def daily_peak_risk(spark: SparkSession, tables_dir: str,
                    as_of: dt.date | None = DEFAULT_SCORING_DATE) -> DataFrame:
    """Peak-day probability for each upcoming forecast day of each area.

    The model and its feature list go to ``daily_model``; keyed predictions to
    ``daily_predictions``.
    """
    model, _ = _train_daily_model(spark, tables_dir)
    rows = daily_scoring_table(spark, tables_dir, as_of)
    scored = cl.with_steps(cl.score(model, rows, ["area_id", "date"]), "area_id", "date")
    preds = cut_lineage(scored.select("area_id", "date", "step", "prediction", "p0", "p1"))
    sinks.write_table(preds, output_path(spark, "daily_predictions"))
    return preds


def peak_risk_replay(spark: SparkSession, tables_dir: str, cutoff: dt.date = DEFAULT_SCORING_DATE) -> DataFrame:
    """What daily runs from ``cutoff`` on would have said, beside what then happened.

    One classifier learns from the days before ``cutoff`` alone and scores the
    forecasts of every later issue date; without both labels among those days,
    nothing is predicted.
    """
    from pyspark.sql import functions as F

    demand, areas = _demand(spark, tables_dir), _areas(spark, tables_dir)
    known = fe.daily_training_table(demand.where(F.col("date") < F.lit(cutoff)),
                                    _weather(spark, tables_dir).where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")), areas)
    training = cut_lineage(known)
    rows = fe.past_scoring_tables(_reports(spark, tables_dir), _weather_forecasts(spark, tables_dir),
                                  _stations(spark, tables_dir), areas, cutoff)
    keys = ["area_id", "issue_date", "date"]
    if all(cl.class_counts(training)):
        scored = cl.score(cl.fit(training, fe.DAILY_FEATURES, cl.DAILY_PARAMS), rows, keys)
    else:
        scored = rows.select(*keys, F.lit(None).cast("int").alias("prediction"), F.lit(None).cast("double").alias("p1"))
    return scored.join(fe.daily_labels(demand), ["area_id", "date"]).select(
        *keys, F.datediff("date", "issue_date").alias("lead_day"), "label", "prediction", "p1")


def export_predictions_text(spark: SparkSession, tables_dir: str,
                            as_of: dt.date | None = DEFAULT_SCORING_DATE) -> DataFrame:
    """Daily predictions as two headerless text files (classes; p0,p1) in %.18e notation."""
    preds = daily_peak_risk(spark, tables_dir, as_of)
    lines = sinks.prediction_lines(preds)
    ordered = lines.orderBy("area_id", "date")

    def write(folder: str) -> None:
        sinks.write_text_lines(ordered, "class_line", f"{folder}/classes")
        sinks.write_text_lines(ordered, "prob_line", f"{folder}/probabilities")

    sinks.write_version(spark, output_path(spark, "prediction_text"), write)
    return lines


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily features ranked by how many tree nodes split on them."""
    model, folder = _train_daily_model(spark, tables_dir)
    return cut_lineage(cl.split_counts(spark, folder, model.features))


def _daily_out_of_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = cut_lineage(daily_training_table(spark, tables_dir))
    scores = cl.cross_validate(training, fe.DAILY_FEATURES, ["area_id", "date"], ["area_id", "date"],
                               cl.DAILY_VALIDATION_PARAMS)
    sinks.write_table(scores, output_path(spark, "daily_out_of_fold_scores"))
    return scores


def daily_model_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fold_report(_daily_out_of_fold(spark, tables_dir))


def oof_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.calibration(_daily_out_of_fold(spark, tables_dir))


def hourly_model_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.fold_report(_hourly_out_of_fold(spark, tables_dir))


def _hourly_series(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``hourly_series_long`` on stored rows, and these rows: an hour's six measures are stored as one."""
    hours = cut_lineage(hourly_training_table(spark, tables_dir).select("area_id", "ts", *fe.HOURLY_SERIES))
    return fe.hourly_series_long(hours), hours


def series_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour forecasts of every area's six hourly series on the area's shared horizon."""
    series, hours = _hourly_series(spark, tables_dir)
    horizon = forecast_horizon_frame(spark, tables_dir)
    return fc.series_forecast(series, horizon, hours=hours)


def hourly_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-origin errors of the forecaster per area, metric, origin and horizon hour."""
    series, hours = _hourly_series(spark, tables_dir)
    return fc.backtest(series, hours=hours)


def hourly_peak_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-24-hour forecasts of six measures per area and each hour's peak-band probability.

    Predictions are written with their keys to ``hourly_predictions``.
    """
    from pyspark.sql import functions as F
    from peakcast.functions.timecols import hour_ending_parts

    training = cut_lineage(hourly_training_table(spark, tables_dir))
    model = cl.fit(training, fe.HOURLY_FEATURES, cl.HOURLY_PARAMS)
    cl.save(spark, model, output_path(spark, "hourly_model"))
    series = fe.hourly_series_long(training)
    horizon = dr.forecast_horizon_frame(_demand(spark, tables_dir))
    forecasts = fc.series_forecast(series, horizon, hours=training.select("area_id", "ts", *fe.HOURLY_SERIES))
    wide = forecasts.groupBy("area_id", "ts").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("yhat"))).alias(m) for m in fe.HOURLY_SERIES])
    _, hour = hour_ending_parts("ts")
    rows = wide.select("area_id", "ts", *fe.HOURLY_SERIES, hour.alias("hour"), F.month("ts").alias("month"),
                       F.dayofmonth("ts").alias("day"), F.weekday("ts").alias("weekday"))
    scored = cl.score(model, rows, ["area_id", "ts", *fe.HOURLY_SERIES])
    preds = cut_lineage(scored)
    sinks.write_table(preds, output_path(spark, "hourly_predictions"))
    return preds


def demand_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each area hour has had, written to ``demand_versions``, so that reports can be repeated as of any time."""
    versions = dr.demand_version_history(_demand(spark, tables_dir))
    return spark.read.schema(versions.schema).parquet(sinks.write_table(versions, output_path(spark, "demand_versions")))


def peak_call_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the peak days that past demand forecasts pointed to came true, by lead day."""
    return pr.peak_call_review(_demand(spark, tables_dir), _forecast_rows(spark, tables_dir))


def peak_day_chance(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_SCORING_DATE) -> DataFrame:
    """How likely each upcoming day is to enter its area's five highest, judged by earlier forecasts' errors."""
    return pr.peak_day_chance(_demand(spark, tables_dir), _forecast_rows(spark, tables_dir), as_of)


def next_year_peak_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether classifiers of earlier years would have picked out each year's peak days."""
    return pr.next_year_peak_test(daily_training_table(spark, tables_dir), cl.DAILY_PARAMS)


def peak_day_restatement(spark: SparkSession, tables_dir: str,
                         known_by: dt.datetime = dt.datetime(2019, 1, 15)) -> DataFrame:
    """How rows loaded from ``known_by`` on changed each area's yearly peak days."""
    return wt.peak_day_restatement(_demand(spark, tables_dir), known_by)


def peak_day_watch(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_SCORING_DATE) -> DataFrame:
    """Which forecast days are about to enter the year's five highest."""
    return wt.peak_day_watch(_demand(spark, tables_dir), _reports(spark, tables_dir), as_of)


def scoring_feature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares the features about to be scored with those learned from."""
    return wt.scoring_feature_check(daily_training_table(spark, tables_dir), daily_scoring_table(spark, tables_dir))


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def refresh_demand_history(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rewrite ``demand_history`` (partitioned by year) from the landed demand files.

    Unparseable lines go to ``demand_history_quarantine`` with path and line number.
    """
    rows, bad = hi.parse_demand_history(_landed(spark, tables_dir), as_of)
    sinks.write_table(bad, output_path(spark, "demand_history_quarantine"))
    path = sinks.write_table(rows, output_path(spark, "demand_history"), ["year"])
    return spark.read.schema(rows.schema).parquet(path).select(
        "area_code", "date", "hour", "market_demand", "demand", "year", "file_path")


def refresh_weather_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite ``weather_history`` (partitioned by year) from the landed weather files."""
    from pyspark.sql import functions as F
    rows, bad = hi.parse_weather_history(_landed(spark, tables_dir))
    sinks.write_table(bad, output_path(spark, "weather_history_quarantine"))
    dated = rows.withColumn("year", F.year("ts"))
    path = sinks.write_table(dated, output_path(spark, "weather_history"), ["year"])
    return spark.read.schema(dated.schema).parquet(path).select(*rows.columns)


def landed_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.landed_file_check(_landed(spark, tables_dir))


def read_raw_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file laid out under its own name, then read back from the folder as one history."""
    folder = output_path(spark, f"raw_files/{run_tag()}")
    lt.write_bodies(_landed(spark, tables_dir).where("kind in ('demand', 'weather')"), folder)
    return hi.read_raw_folder(spark, folder)


def demand_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed demand rows into the current table under ``demand_stream``."""
    from peakcast.sources.tables import table_path
    from peakcast.streaming.demand_upsert import demand_stream_upsert as run
    from peakcast.streaming.upsert import state_folder, stream_source
    source = table_path(tables_dir, "demand_hourly")
    folder, name = stream_source(spark, source)
    return run(spark, folder, state_folder(output_path(spark, "demand_stream"), source), file_filter=name)


def weather_forecast_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream weather forecast responses into the current hourly forecast under ``weather_stream``."""
    from peakcast.sources.tables import table_path
    from peakcast.streaming.upsert import state_folder, stream_source
    from peakcast.streaming.weather_latest import weather_forecast_stream_latest as run
    source = table_path(tables_dir, "weather_forecasts")
    folder, name = stream_source(spark, source)
    return run(spark, folder, _stations(spark, tables_dir),
               state_folder(output_path(spark, "weather_stream"), source), file_filter=name)


def _hourly_out_of_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = cut_lineage(hourly_training_table(spark, tables_dir))
    scores = cl.cross_validate(training, fe.HOURLY_FEATURES, ["area_id", "ts"], ["area_id", "ts"], cl.HOURLY_PARAMS)
    sinks.write_table(scores, output_path(spark, "hourly_out_of_fold_scores"))
    return scores


def daily_validation_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean out-of-fold ROC curve (with a one-std band) of the learned daily classifier."""
    from peakcast.operators import roc
    oof = _daily_out_of_fold(spark, tables_dir)
    return roc.mean_curve(roc.roc_on_grid(roc.roc_points(oof, ["fold"], "p1", "label"), ["fold"]))


def hourly_validation_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean out-of-fold ROC curve (with a one-std band) of the learned hourly classifier."""
    from peakcast.operators import roc
    oof = _hourly_out_of_fold(spark, tables_dir)
    return roc.mean_curve(roc.roc_on_grid(roc.roc_points(oof, ["fold"], "p1", "label"), ["fold"]))


def hourly_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly classifier's ten features ranked by how many tree nodes split on them."""
    training = cut_lineage(hourly_training_table(spark, tables_dir))
    model = cl.fit(training, fe.HOURLY_FEATURES, cl.HOURLY_PARAMS)
    folder = cl.save(spark, model, output_path(spark, "hourly_model"))
    return cut_lineage(cl.split_counts(spark, folder, model.features))
