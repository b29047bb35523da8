"""Training sets: weekly features, target and population in one lazy plan.

The temperature weeks form the spine; the other features, the case target and
the population are left-joined on the ISO week (and year).  Every joined side
is aggregated to at most one row per series and week first, so the joins are
small; the national sides are broadcast under a bound derived from the date
range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorwatch.functions.weeks import iso_week, iso_week_monday, iso_year, iso_yyyyww_of, yyyyww
from vectorwatch.operators import aggregates as agg
from vectorwatch.operators import serotypes as sero
from vectorwatch.plans import features as feat

TRAINING_COLUMNS = [
    "year", "eweek", "max_t_scale_12_wk_avg_0", "days_since_switch", "nino34_12_wk_avg_4",
    "days_no_rain_12_wk_total_0", "cases", "population", "date",
]
TRAINING_SCHEMA = (
    "year int, eweek int, max_t_scale_12_wk_avg_0 double, days_since_switch int, "
    "nino34_12_wk_avg_4 double, days_no_rain_12_wk_total_0 int, cases bigint, "
    "population bigint, date date"
)


def strain_switch_feature(weekly_strains: DataFrame, start, end,
                          by: Sequence[str] = ()) -> DataFrame:
    """``days_since_switch`` keyed by ISO week, from the weekly strain table."""
    leaders = sero.tied_leading_strains(weekly_strains, start, end, by)
    dominant = sero.dominant_strain(leaders, by)
    return sero.days_since_switch(dominant, by)


def population_by_year(population: DataFrame, start, end) -> DataFrame:
    """Population rows of the ISO years a ``[start, end)`` range can touch.

    Years are unique in the table, so the result has at most one row per year
    of the range: a proven bound that allows a broadcast join.
    """
    first = int(str(start)[:4]) - 1
    last = int(str(end)[:4]) + 1
    return (population.filter((F.col("year") >= first) & (F.col("year") <= last))
            .select(F.col("year").cast("int"), F.col("population").cast("bigint")))


def national_training_set(temp: DataFrame, rain: DataFrame, sst_index: DataFrame,
                          weekly_strains: DataFrame, population: DataFrame,
                          start=feat.DEFAULT_START, end=feat.DEFAULT_END) -> DataFrame:
    """One row per ISO week of the temperature spine in ``[start, end)``.

    ``days_since_switch`` missing for a week becomes 0; other missing features
    stay NULL.  ``population`` is that of the week's ISO year and ``date`` the
    week's Monday.
    """
    return _training_weeks(feat.temperature_anomaly_feature(temp, start, end, 12, 0), rain, sst_index,
                           weekly_strains, population, start, end)


def national_training_set_of_days(temp_days: DataFrame, rain_days: DataFrame, sst_index: DataFrame,
                                  weekly_strains: DataFrame, population: DataFrame, start, end) -> DataFrame:
    """:func:`national_training_set` from each day's ``total`` and number of ``readable`` readings."""
    weekly = agg.weekly_mean_of_days(agg.in_range(temp_days, start, end), "dbt_max_mean")
    rain = rain_days.select("date", F.col("total").alias("rainfall_amt_total"))
    return _training_weeks(feat.anomaly_of_weeks(weekly), rain, sst_index, weekly_strains, population, start, end)


def _training_weeks(spine: DataFrame, rain: DataFrame, sst_index: DataFrame, weekly_strains: DataFrame,
                    population: DataFrame, start, end) -> DataFrame:
    keys = ["year", "eweek"]
    nino = feat.nino34_feature(sst_index, start, end, 12, 4)
    dry = feat.dry_day_feature(rain, start, end, 12, 0, True)
    dss = strain_switch_feature(weekly_strains, start, end).select(*keys, "days_since_switch")
    target = sero.weekly_case_target(weekly_strains, start, end)
    pop = population_by_year(population, start, end)
    out = (spine
           .join(nino, keys, "left")
           .join(dry, keys, "left")
           .join(dss, keys, "left")
           .join(target, keys, "left")
           .join(pop, "year", "left"))
    return out.select(
        F.col("year").cast("int"), F.col("eweek").cast("int"),
        "max_t_scale_12_wk_avg_0",
        F.coalesce("days_since_switch", F.lit(0)).cast("int").alias("days_since_switch"),
        "nino34_12_wk_avg_4", "days_no_rain_12_wk_total_0",
        F.col("cases").cast("bigint"), F.col("population").cast("bigint"),
        iso_week_monday("year", "eweek").alias("date"),
    )


def sector_training_set(national: DataFrame, sector_weekly: DataFrame, start, end) -> DataFrame:
    """National features for every sector and week, with the sector's own cases.

    The grid of sector by week is generated per sector with ``sequence`` over
    the range's Mondays and matched to the national weeks by an equi-join, so
    no cross product is planned; the national side is bounded by the range.
    """
    national_weeks = national.select("year", "eweek")
    sectors = (sector_weekly.join(national_weeks, ["year", "eweek"], "left_semi")
               .select("sector_id").distinct())
    first = F.trunc(F.lit(str(start)).cast("date"), "week")
    last = F.trunc(F.lit(str(end)).cast("date"), "week")
    grid = sectors.select(
        "sector_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))).alias("monday"))
    grid = grid.select("sector_id", iso_year("monday").alias("year"),
                       iso_week("monday").alias("eweek"))
    nat = national.drop("cases")
    rows = grid.join(nat, ["year", "eweek"], "inner")
    cases = sector_weekly.select("sector_id", "year", "eweek", "cases")
    out = rows.join(cases, ["sector_id", "year", "eweek"], "left")
    return out.select("sector_id", *TRAINING_COLUMNS)


def label_masking(training: DataFrame, train_start="2020-01-01", train_end="2022-12-31",
                  test_start="2023-01-01", test_end="2023-12-31",
                  outside: str = "keep") -> DataFrame:
    """Keep actual cases and blank the label of test weeks.

    Ranges are half-open on ``yyyyww``; each date bound maps to its ISO week.
    The train range is tested first; a week outside both ranges keeps its label
    with ``outside="keep"`` and loses it with ``outside="mask"``.
    """
    if outside not in ("keep", "mask"):
        raise ValueError(f"outside must be 'keep' or 'mask', got {outside!r}")
    tr0, tr1 = iso_yyyyww_of(train_start), iso_yyyyww_of(train_end)
    te0, te1 = iso_yyyyww_of(test_start), iso_yyyyww_of(test_end)
    ym = F.col("yearmonth")
    in_train = (ym >= tr0) & (ym < tr1)
    in_test = (ym >= te0) & (ym < te1)
    label = (F.when(in_train, F.col("cases_actual"))
             .when(in_test, F.lit(None))
             .otherwise(F.col("cases_actual") if outside == "keep" else F.lit(None)))
    base = training.withColumns({"yearmonth": yyyyww("year", "eweek"),
                                 "cases_actual": F.col("cases")})
    out = base.withColumn("cases", label.cast("bigint"))
    extra = [c for c in training.columns if c not in TRAINING_COLUMNS]
    return out.select(*extra, "year", "eweek", "yearmonth", "max_t_scale_12_wk_avg_0",
                      "days_since_switch", "nino34_12_wk_avg_4", "days_no_rain_12_wk_total_0",
                      "cases", "cases_actual", "population", "date")


def population_lookup(target: DataFrame, population: DataFrame, start, end) -> DataFrame:
    """Weekly cases with the population of the ISO year, the offset and the rate."""
    pop = population_by_year(population, start, end)
    out = target.join(pop, "year", "left")
    return out.select(
        "year", "eweek", "cases", "population",
        F.log(F.col("population") / F.lit(100000.0)).alias("offset"),
        (F.col("cases") * F.lit(100000.0) / F.col("population")).alias("rate"),
    )
