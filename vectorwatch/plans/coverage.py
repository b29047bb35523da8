"""Weeks in which a weather station reported nothing usable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorwatch.functions.parsing import valid_measure
from vectorwatch.functions.weeks import iso_week, iso_year, week_monday


def weekly_gaps(table: DataFrame, table_name: str, measure: str) -> DataFrame:
    """One row per station and ISO week without a reading between its first and its last.

    Rows are reduced to station-weeks first, so what follows handles at most 53
    rows per station and year.
    """
    weeks = table.groupBy("station_id", week_monday("date").alias("monday")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(valid_measure(measure)).alias("readings"))
    read = weeks.filter("readings > 0")
    span = read.groupBy("station_id").agg(F.sequence(F.min("monday"), F.max("monday"), F.expr("interval 7 days"))
                                          .alias("mondays"))
    active = span.select("station_id", F.explode("mondays").alias("monday"))
    silent = (active.join(weeks, ["station_id", "monday"], "left").filter("coalesce(readings, 0) = 0")
              .select("station_id", "monday", F.coalesce("days", F.lit(0)).cast("long").alias("days")))
    station = Window.partitionBy("station_id")
    number = F.row_number().over(station.orderBy("monday"))
    # Weeks of one unbroken run share the Monday that lies as many weeks back as their number.
    numbered = silent.withColumn("run", F.date_sub("monday", number * 7))
    run = Window.partitionBy("station_id", "run")
    return numbered.select(
        F.lit(table_name).alias("table_name"), "station_id", iso_year("monday").cast("int").alias("year"),
        iso_week("monday").cast("int").alias("eweek"), "days", F.min("monday").over(run).alias("gap_start"),
        F.count(F.lit(1)).over(run).cast("int").alias("gap_weeks"),
        F.count(F.lit(1)).over(station).cast("int").alias("station_gap_weeks"))


STATION_WEEKLY_COVERAGE_GAPS_SQL = """
WITH readings AS (
  SELECT 'rain_obs' AS table_name, station_id, date, rainfall_amt_total AS v FROM rain_obs
  UNION ALL SELECT 'temp_obs', station_id, date, dbt_max FROM temp_obs
), weeks AS (
  SELECT table_name, station_id, CAST(date_trunc('week', date) AS DATE) AS monday, count(*) AS days,
         count(*) FILTER (v IS NOT NULL AND NOT isnan(v)) AS n
  FROM readings GROUP BY ALL
), span AS (
  SELECT table_name, station_id, unnest(generate_series(first, last, INTERVAL 7 DAY)) AS monday
  FROM (SELECT table_name, station_id, min(monday) AS first, max(monday) AS last
        FROM weeks WHERE n > 0 GROUP BY table_name, station_id)
), silent AS (
  SELECT s.table_name, s.station_id, CAST(s.monday AS DATE) AS monday, coalesce(w.days, 0) AS days
  FROM span s LEFT JOIN weeks w
    ON w.table_name = s.table_name AND w.station_id = s.station_id AND w.monday = s.monday
  WHERE coalesce(w.n, 0) = 0
), runs AS (
  SELECT *, monday - 7 * CAST(row_number() OVER (PARTITION BY table_name, station_id ORDER BY monday) AS INT) AS run
  FROM silent
)
SELECT table_name, station_id, isoyear(monday) AS year, weekofyear(monday) AS eweek, days,
       min(monday) OVER (PARTITION BY table_name, station_id, run) AS gap_start,
       count(*) OVER (PARTITION BY table_name, station_id, run) AS gap_weeks,
       count(*) OVER (PARTITION BY table_name, station_id) AS station_gap_weeks
FROM runs
"""
