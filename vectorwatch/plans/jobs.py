"""Runnable jobs: each reads the stored tables of a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir)``.  Jobs that, by their
purpose, persist a result (a keyed load, a published training set) write below
the session's store root (see :mod:`vectorwatch.session`) in a folder named
after the job and the input folder, and return the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorwatch.charts import DASHBOARD
from vectorwatch.experiments import LONG, SHORT
from vectorwatch.operators import cleaning as C
from vectorwatch.operators import serotypes as sero
from vectorwatch.plans import cases as K
from vectorwatch.plans import daily_sums
from vectorwatch.plans import features as feat
from vectorwatch.plans import forecasts
from vectorwatch.plans import ingest as I
from vectorwatch.plans import model as M
from vectorwatch.plans import reports as R
from vectorwatch.plans import training as T
from vectorwatch.session import job_store, stored
from vectorwatch.sources import store
from vectorwatch.sources.sst_text import parse_index_lines
from vectorwatch.plans.coverage import weekly_gaps
from vectorwatch.sources.tables import read_table, stream_path, table_path

NATIONAL = (feat.DEFAULT_START, feat.DEFAULT_END)
CURRENT = ("2020-01-01", "2024-12-30")
SWEEP_WINDOWS, SWEEP_LAGS = (4, 8, 12, 16), (0, 1, 2, 3, 4)
LONG_EXPERIMENT = (LONG.train[0], LONG.test[1])


# ------------------------------------------------------------------ inputs


def sst_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly sea-surface-temperature index parsed from its text lines."""
    return parse_index_lines(read_table(spark, tables_dir, "sst_lines"))


def case_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed case table (consistent case ids only)."""
    return sero.case_table(read_table(spark, tables_dir, "case_records"))


def weekly_strains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sero.serotype_weekly(case_table(spark, tables_dir))


def site_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release-site table; a postal code in two site groups is refused, as in its load."""
    sites = I.site_table(read_table(spark, tables_dir, "release_sites"))
    I.check_one_row_per_postal(sites)
    return sites


def national_set(spark: SparkSession, tables_dir: str, start=NATIONAL[0],
                 end=NATIONAL[1], strains: DataFrame | None = None) -> DataFrame:
    """The national training set of a date range; ``strains`` may hold the weekly strain table.

    Several features come from that table, so the cases are read for it once and it is kept.
    """
    if strains is None:
        strains = stored(weekly_strains(spark, tables_dir))
    return T.national_training_set(
        read_table(spark, tables_dir, "temp_obs"), read_table(spark, tables_dir, "rain_obs"),
        sst_index(spark, tables_dir), strains,
        read_table(spark, tables_dir, "population"), start, end)


# ---------------------------------------------------------------- features


def weekly_mean_temperature(spark, tables_dir):
    return feat.weekly_mean_temperature(read_table(spark, tables_dir, "temp_obs"), *NATIONAL)


def temperature_anomaly_feature(spark, tables_dir):
    return feat.temperature_anomaly_feature(read_table(spark, tables_dir, "temp_obs"), *NATIONAL)


def nino34_feature(spark, tables_dir):
    return feat.nino34_feature(sst_index(spark, tables_dir), *NATIONAL)


def daily_rain_total(spark, tables_dir):
    return feat.daily_rain_total(read_table(spark, tables_dir, "rain_obs"), *NATIONAL)


def weekly_dry_days(spark, tables_dir):
    return feat.weekly_dry_days(read_table(spark, tables_dir, "rain_obs"), *NATIONAL)


def dry_day_feature(spark, tables_dir):
    return feat.dry_day_feature(read_table(spark, tables_dir, "rain_obs"), *NATIONAL)


def station_temperature_anomaly(spark, tables_dir):
    return feat.temperature_anomaly_feature(read_table(spark, tables_dir, "temp_obs"), *NATIONAL,
                                            by=("station_id",))


def station_dry_day_feature(spark, tables_dir):
    return feat.dry_day_feature(read_table(spark, tables_dir, "rain_obs"), *NATIONAL,
                                by=("station_id",))


def feature_window_sweep(spark, tables_dir):
    return feat.feature_grid(read_table(spark, tables_dir, "temp_obs"),
                             read_table(spark, tables_dir, "rain_obs"),
                             sst_index(spark, tables_dir), "2010-01-01", "2024-01-01",
                             SWEEP_WINDOWS, SWEEP_LAGS)


# ---------------------------------------------------------------- strains


def serotype_weekly_build(spark, tables_dir):
    """Build the weekly strain table and publish it, replacing the previous one."""
    out = weekly_strains(spark, tables_dir)
    return store.publish_and_read(out, job_store(spark, "serotype_weekly", tables_dir))


def tied_leading_strains(spark, tables_dir):
    return sero.tied_leading_strains(weekly_strains(spark, tables_dir), *NATIONAL)


def dominant_strain(spark, tables_dir):
    leaders = sero.tied_leading_strains(weekly_strains(spark, tables_dir), *NATIONAL)
    return sero.dominant_strain(leaders)


def days_since_switch_feature(spark, tables_dir):
    return T.strain_switch_feature(weekly_strains(spark, tables_dir), *NATIONAL)


def weekly_case_target(spark, tables_dir):
    return sero.weekly_case_target(weekly_strains(spark, tables_dir), *NATIONAL)


# --------------------------------------------------------------- training


def national_training_set(spark, tables_dir):
    """Publish the national training set (replacing the previous one) and a CSV copy."""
    out = national_set(spark, tables_dir)
    base = job_store(spark, "national_training_set", tables_dir)
    table = store.publish_and_read(out, f"{base}/table")
    store.publish(table, f"{base}/csv", fmt="csv", options={"header": "true"})
    return table


def long_experiment_training_set(spark, tables_dir):
    out = national_set(spark, tables_dir, *LONG_EXPERIMENT)
    return store.publish_and_read(
        out, job_store(spark, "training_set_20100101_20231231", tables_dir))


def current_training_set_refresh(spark, tables_dir):
    """Add newly landed weather to the stored days, then republish index, strains and training set."""
    temp, rain = (
        daily_sums.refresh(spark, readings, table_path(tables_dir, f"{kind}_obs"), table_path(tables_dir, f"{kind}_batch"),
                           job_store(spark, f"current_{kind}_store", tables_dir))
        for kind, readings in (("temp", daily_sums.TEMPERATURE), ("rain", daily_sums.RAINFALL)))
    strains = store.publish_and_read(weekly_strains(spark, tables_dir), job_store(spark, "current_strains", tables_dir))
    out = T.national_training_set_of_days(temp, rain, sst_index_refresh(spark, tables_dir), strains,
                                          read_table(spark, tables_dir, "population"), *CURRENT)
    return store.publish_and_read(out, job_store(spark, "current_training_set", tables_dir))


def training_set_csv_export(spark, tables_dir):
    """Write the national training set as CSV with a header and read it back typed."""
    out = national_set(spark, tables_dir)
    path = store.publish(out, job_store(spark, "training_set_csv", tables_dir), fmt="csv",
                         options={"header": "true"})
    return (spark.read.schema(T.TRAINING_SCHEMA).option("header", "true")
            .option("mode", "FAILFAST").csv(path))


def label_masking(spark, tables_dir):
    return T.label_masking(national_set(spark, tables_dir))


def population_lookup(spark, tables_dir):
    start, end = "2010-01-01", "2025-01-01"
    target = sero.weekly_case_target(weekly_strains(spark, tables_dir), start, end)
    return T.population_lookup(target, read_table(spark, tables_dir, "population"), start, end)


def sector_weekly_cases(spark, tables_dir):
    return K.sector_weekly_cases(case_table(spark, tables_dir), site_table(spark, tables_dir))


def sector_training_set(spark, tables_dir):
    national = national_set(spark, tables_dir)
    sectors = stored(K.sector_weekly_cases(case_table(spark, tables_dir), site_table(spark, tables_dir)))
    out = T.sector_training_set(national, sectors, *NATIONAL)
    return store.publish_and_read(out, job_store(spark, "sector_training_set", tables_dir))


# ------------------------------------------------------------------ cases


def daily_case_counts(spark, tables_dir):
    return K.daily_case_counts(case_table(spark, tables_dir))


def cluster_case_counts(spark, tables_dir):
    return K.cluster_case_counts(case_table(spark, tables_dir))


def case_residence_profile(spark, tables_dir):
    return K.case_residence_profile(case_table(spark, tables_dir))


def column_profile(spark, tables_dir):
    return K.column_profile(read_table(spark, tables_dir, "case_records"))


def weekly_distinct_postals_approx(spark, tables_dir):
    return K.weekly_distinct_postals(read_table(spark, tables_dir, "case_records"))


def release_site_case_counts(spark, tables_dir):
    return K.release_site_case_counts(case_table(spark, tables_dir), site_table(spark, tables_dir))


def sector_release_exposure(spark, tables_dir):
    groups = release_rollup_keep_unreleased(spark, tables_dir)
    return K.sector_release_exposure(case_table(spark, tables_dir), groups)


def case_line_list_load(spark, tables_dir):
    """Load consistent cases into the stored case table; return the stored table."""
    stored = job_store(spark, "case_table", tables_dir)
    I.load_cases(spark, read_table(spark, tables_dir, "case_records"), stored)
    return store.read_keyed(spark, stored).select(*sero.CASE_COLUMNS)


# -------------------------------------------------------------- dashboard


def daily_rainfall_mean(spark, tables_dir):
    return R.daily_rainfall_mean(read_table(spark, tables_dir, "rain_obs"))


def daily_temperature_mean(spark, tables_dir):
    return R.daily_temperature_mean(read_table(spark, tables_dir, "temp_obs"))


def daily_rainfall_chart(spark, tables_dir):
    return R.daily_rainfall_chart(R.daily_rainfall_mean(read_table(spark, tables_dir, "rain_obs")))


def weekly_temperature_chart(spark, tables_dir):
    return R.weekly_temperature_chart(
        R.daily_temperature_mean(read_table(spark, tables_dir, "temp_obs")))


def ssta_chart(spark, tables_dir):
    return R.ssta_chart(sst_index(spark, tables_dir))


def monthly_releases(spark, tables_dir):
    return R.monthly_releases(site_table(spark, tables_dir))


def release_pivot_chart(spark, tables_dir):
    return R.release_pivot_chart(R.monthly_releases(site_table(spark, tables_dir)))


def dashboard_refresh(spark, tables_dir, time_range=("2023-01-01", "2024-01-01")):
    """Every dashboard chart from its definition file, under one time range (half-open; None for all dates)."""
    datasets = {"daily_rainfall_mean": daily_rainfall_mean(spark, tables_dir),
                "daily_temperature_mean": daily_temperature_mean(spark, tables_dir),
                "sea_surface_temperature": sst_index(spark, tables_dir),
                # A postal code in several site groups counts in each.
                "monthly_releases": R.monthly_releases(release_rollup_keep_unreleased(spark, tables_dir))}
    return R.dashboard(datasets, DASHBOARD, time_range or (None, None))


def chart_time_series(spark, tables_dir):
    return R.weekly_station_rain_chart(read_table(spark, tables_dir, "rain_obs"))


# ------------------------------------------------------------- landed rows


def rain_batch_parse(spark, tables_dir):
    return C.parse_rain_batch(read_table(spark, tables_dir, "rain_batch"))


def temp_batch_parse(spark, tables_dir):
    return C.parse_temp_batch(read_table(spark, tables_dir, "temp_batch"))


def filename_date_repair(spark, tables_dir):
    rain = C.date_repair(read_table(spark, tables_dir, "rain_batch"), "rain")
    temp = C.date_repair(read_table(spark, tables_dir, "temp_batch"), "temp")
    return rain.unionByName(temp)


def null_date_audit(spark, tables_dir):
    return C.null_date_audit(filename_date_repair(spark, tables_dir))


def first_row_per_station_day(spark, tables_dir):
    parsed = C.parse_rain_batch(read_table(spark, tables_dir, "rain_batch"))
    return C.first_row_per_key(C.dated_rows(parsed))


def repeated_key_audit(spark, tables_dir):
    parsed = C.dated_rows(C.parse_rain_batch(read_table(spark, tables_dir, "rain_batch")))
    return C.repeated_key_rows(parsed, ["rainfall_amt_total", "rainfall_duration_min"])


def identical_row_removal(spark, tables_dir):
    return C.identical_rows(read_table(spark, tables_dir, "rain_batch"))


def rainfall_keyed_upsert(spark, tables_dir):
    """Report insert/skip per batch station-day and append the inserted keys."""
    rain_obs = read_table(spark, tables_dir, "rain_obs")
    first = first_row_per_station_day(spark, tables_dir)
    report = I.keyed_upsert_report(first, rain_obs)
    batch = I.conform(first, I.RAIN_COLUMNS, I.WEATHER_TYPES).withColumn("year", F.year("date"))
    store.insert_new_keys(spark, batch, job_store(spark, "rain_store_keyed_upsert", tables_dir),
                          ["station_id", "date"], partition_col="year", sort_col="date",
                          archive=I.by_year(rain_obs, I.RAIN_COLUMNS))
    return report


def rainfall_consolidation(spark, tables_dir):
    stored, archive = job_store(spark, "rain_store", tables_dir), read_table(spark, tables_dir, "rain_obs")
    parsed = C.parse_rain_batch(read_table(spark, tables_dir, "rain_batch"))
    I.consolidate_weather(spark, parsed, stored, archive, I.RAIN_COLUMNS,
                          ["rainfall_amt_total", "rainfall_duration_min"], "rainfall")
    return I.read_weather_store(spark, stored, archive, I.RAIN_COLUMNS)


def temperature_consolidation(spark, tables_dir):
    stored, archive = job_store(spark, "temp_store", tables_dir), read_table(spark, tables_dir, "temp_obs")
    parsed = C.parse_temp_batch(read_table(spark, tables_dir, "temp_batch"))
    I.consolidate_weather(spark, parsed, stored, archive, I.TEMP_COLUMNS,
                          ["dbt_max", "dbt_min", "dbt_mean", "rh_mean"], "temperature")
    return I.read_weather_store(spark, stored, archive, I.TEMP_COLUMNS)


def sst_index_refresh(spark, tables_dir):
    """Parse the index text and publish it as the stored index table."""
    return store.publish_and_read(sst_index(spark, tables_dir),
                                  job_store(spark, "elnino34", tables_dir))


def release_site_load(spark, tables_dir):
    stored = job_store(spark, "site_table", tables_dir)
    I.load_sites(spark, read_table(spark, tables_dir, "release_sites"), stored)
    return store.read_keyed(spark, stored).select(
        "postal", "sector_id", "premise_type", "release_date", "total_dwelling")


def release_rollup_keep_unreleased(spark, tables_dir):
    rows = I.normalize_sites(read_table(spark, tables_dir, "release_sites"))
    out = I.rollup_sites(rows, keep_unreleased=True)
    return out.select("workbook", "postal", "sector_id", "premise_type", "release_date",
                      "total_dwelling")


def site_record_normalize(spark, tables_dir):
    return I.normalize_sites(read_table(spark, tables_dir, "release_sites"))


# ------------------------------------------------------------------ audits


def stored_key_validation(spark, tables_dir):
    rain = C.key_validation(read_table(spark, tables_dir, "rain_obs"), "rain_obs",
                            ["station_id", "date"],
                            ["rainfall_amt_total", "rainfall_duration_min"], None)
    temp = C.key_validation(read_table(spark, tables_dir, "temp_obs"), "temp_obs",
                            ["station_id", "date"],
                            ["dbt_max", "dbt_min", "dbt_mean", "rh_max", "rh_min", "rh_mean"],
                            ("dbt_min", "dbt_max"))
    return rain.unionByName(temp)


def station_coverage(spark, tables_dir):
    from vectorwatch.functions.parsing import valid_measure

    def cover(name, measure):
        t = read_table(spark, tables_dir, name)
        return t.groupBy(F.lit(name).alias("table_name"), "station_id",
                         F.year("date").cast("int").alias("year")).agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(valid_measure(measure)).alias("valid_days"),
            F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return cover("rain_obs", "rainfall_amt_total").unionByName(cover("temp_obs", "dbt_mean"))


def station_weekly_coverage_gaps(spark, tables_dir):
    """Weeks per station without a reading, which distort the rolling features."""
    return (weekly_gaps(read_table(spark, tables_dir, "rain_obs"), "rain_obs", "rainfall_amt_total")
            .unionByName(weekly_gaps(read_table(spark, tables_dir, "temp_obs"), "temp_obs", "dbt_max")))


def station_rain_quantiles_approx(spark, tables_dir):
    rain = read_table(spark, tables_dir, "rain_obs")
    wet = rain.filter((F.col("rainfall_amt_total") > 0) & ~F.isnan("rainfall_amt_total"))
    q = F.percentile_approx("rainfall_amt_total", [0.5, 0.9, 0.99], 10000)
    out = wet.groupBy("station_id").agg(F.count(F.lit(1)).alias("wet_days"), q.alias("q"))
    return out.select("station_id", "wet_days", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# ------------------------------------------------------------------- model


def _masked(spark, tables_dir):
    return T.label_masking(national_set(spark, tables_dir))


def covariate_binning(spark, tables_dir):
    return M.covariate_binning(_masked(spark, tables_dir))


def model_design_table(spark, tables_dir):
    masked = _masked(spark, tables_dir)
    return M.design_table(masked, M.covariate_binning(masked))


def _national_fit(spark, tables_dir):
    return M.fit_national(_masked(spark, tables_dir))


def negbin_model_fit(spark, tables_dir):
    """Posterior effects, precisions and dispersion of the national model."""
    return M.coefficient_table(_national_fit(spark, tables_dir))


def fitted_values(spark, tables_dir):
    return _national_fit(spark, tables_dir).weeks.select("date", "mean", "lower", "upper")


def model_criteria(spark, tables_dir):
    return M.model_criteria(_national_fit(spark, tables_dir))


def observed_vs_predicted(spark, tables_dir):
    return M.observed_vs_predicted(_national_fit(spark, tables_dir).weeks)


def case_forecast_experiment(spark, tables_dir):
    """Mask the test labels, fit, and return weekly fitted means with 95% intervals."""
    out = _national_fit(spark, tables_dir).weeks.select(
        "year", "eweek", "date", "cases_actual", F.col("cases").isNull().alias("masked"), "mean", "lower", "upper")
    return store.publish_and_read(out, job_store(spark, "case_forecast_experiment", tables_dir))


def _experiment_set(spark, tables_dir, experiment, strains=None):
    training = national_set(spark, tables_dir, experiment.train[0], experiment.test[1], strains)
    return T.label_masking(training, *experiment.train, *experiment.test)


def forecast_accuracy_by_horizon(spark, tables_dir):
    """Error and coverage of both experiments' forecasts, by weeks ahead."""
    strains = stored(weekly_strains(spark, tables_dir))
    short, long = (M.accuracy_by_horizon(M.fit_national(_experiment_set(spark, tables_dir, e, strains), e).weeks, e)
                   for e in (SHORT, LONG))
    return short.unionByName(long)


def model_term_effects(spark, tables_dir):
    """What each covariate level, season and year does to expected cases, in both experiments."""
    strains = stored(weekly_strains(spark, tables_dir))
    short, long = (M.term_effects(M.fit_national(_experiment_set(spark, tables_dir, e, strains), e)) for e in (SHORT, LONG))
    return (short.unionByName(long).filter("term <> 'intercept'")
            .select(F.col("series").alias("experiment"), "term", "level", "value", "weeks", "effect", "lower", "upper"))


def model_setting_search(spark, tables_dir):
    """Forecast errors without each model term, and with every window and lag of the climate features."""
    span = (SHORT.train[0], SHORT.test[1])
    grid = feat.feature_grid(read_table(spark, tables_dir, "temp_obs"), read_table(spark, tables_dir, "rain_obs"),
                             sst_index(spark, tables_dir), *span, SWEEP_WINDOWS, SWEEP_LAGS)
    return forecasts.setting_search(_experiment_set(spark, tables_dir, SHORT), grid, SWEEP_WINDOWS, SWEEP_LAGS)


def next_weeks_case_forecast(spark, tables_dir):
    """Bring the stored tables up to date, then forecast national cases for the next 12 weeks."""
    out = forecasts.next_weeks(current_training_set_refresh(spark, tables_dir))
    return store.publish_and_read(out, job_store(spark, "next_weeks_case_forecast", tables_dir))


def yearly_forecast_backtest(spark, tables_dir):
    """Each year from 2013 to 2023 forecast from the weeks before it, beside a seasonal baseline."""
    return M.yearly_backtest(national_set(spark, tables_dir, LONG.train[0], "2024-01-01"), 2013, 2023)


def series_forecasts(spark, tables_dir):
    """One fit per release sector on the sector training set, scored for every week."""
    national = national_set(spark, tables_dir)
    sectors = stored(K.sector_weekly_cases(case_table(spark, tables_dir), site_table(spark, tables_dir)))
    # A sector's week without a reported case had none; only masked weeks are unknown.
    weekly = T.sector_training_set(national, sectors, *NATIONAL).na.fill(0, ["cases"])
    masked = T.label_masking(weekly).withColumnRenamed("sector_id", "series")
    return M.fit(masked).weeks.select(F.col("series").alias("sector_id"), "year", "eweek", "date", "cases",
                                      "cases_actual", "mean", "lower", "upper", "size")


# --------------------------------------------------------------- streaming


def _stream_weather(spark, tables_dir, kind):
    from vectorwatch.streaming import ingest as S

    source = "rain_batch" if kind == "rain" else "temp_batch"
    archive = "rain_obs" if kind == "rain" else "temp_obs"
    schema = read_table(spark, tables_dir, source).schema
    stored = job_store(spark, f"{kind}_store_stream", tables_dir)
    out = S.ingest_weather_stream(spark, stream_path(tables_dir, source), schema, stored,
                                  read_table(spark, tables_dir, archive), kind)
    columns = I.RAIN_COLUMNS if kind == "rain" else I.TEMP_COLUMNS
    return out.select(*columns)


def rain_batch_stream_ingest(spark, tables_dir):
    """Stream landed rainfall rows into the stored station-day table (restartable)."""
    return _stream_weather(spark, tables_dir, "rain")


def temp_batch_stream_ingest(spark, tables_dir):
    """Stream landed temperature rows into the stored station-day table (restartable)."""
    return _stream_weather(spark, tables_dir, "temp")


def case_stream_weekly_counts(spark, tables_dir):
    """Distinct cases per ISO onset week, maintained by a restartable stream."""
    from vectorwatch.streaming import ingest as S

    schema = read_table(spark, tables_dir, "case_records").schema
    out_dir = job_store(spark, "case_stream_weekly_counts", tables_dir)
    return S.run_case_count_stream(spark, stream_path(tables_dir, "case_records"), schema, out_dir)
