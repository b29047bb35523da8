"""Reference SQL (DuckDB dialect) for the weekly climate features.

Each statement reads the stored tables as views under their own names and
states, independently of the DataFrame code, what the feature returns.  The
tests compare every feature with its statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from vectorwatch.plans.features import (DEFAULT_END, DEFAULT_START, dry_days_column,
                                        nino34_column, temperature_column)

TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def trimmed(x: str) -> str:
    return TRIM.format(x=x)


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _part(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)}" if by else ""


def _sel(by: Sequence[str]) -> str:
    return "".join(f"{k}, " for k in by)


def _lag(col: str, lag: int, by: Sequence[str], order: str) -> str:
    if lag == 0:
        return col
    return f"lag({col}, {lag}, 0) OVER ({_part(by)} ORDER BY {order})"


# The weekly index parsed from its text lines: skip four preamble lines, keep
# lines starting with a ddMMMyyyy day, split on five spaces, third pair.
SST_INDEX_SQL = r"""
SELECT DISTINCT date, sst, ssta FROM (
  SELECT try_strptime(string_split(l, '     ')[1], '%d%b%Y')::DATE AS date,
         TRY_CAST(NULLIF(regexp_extract(string_split(l, '     ')[4],
                  '^\s*(-?[0-9]+[.][0-9]+)', 1), '') AS DOUBLE) AS sst,
         TRY_CAST(NULLIF(regexp_extract(string_split(l, '     ')[4],
                  '^\s*-?[0-9]+[.][0-9]+\s*(-?[0-9]+[.][0-9]+)', 1), '') AS DOUBLE) AS ssta
  FROM (SELECT regexp_replace(line, '^\s+', '') AS l FROM sst_lines
        WHERE line_no > 4 AND regexp_matches(line, '^\s*[0-9]{2}[A-Z]{3}[0-9]{4}'))
) WHERE date IS NOT NULL
"""


def weekly_mean_temperature_sql(start=DEFAULT_START, end=DEFAULT_END, by: Sequence[str] = ()):
    return f"""
SELECT {_sel(by)}isoyear(date) AS year, week(date) AS eweek,
       avg({nan_null('dbt_max')}) AS dbt_max_mean
FROM temp_obs WHERE date >= DATE '{start}' AND date < DATE '{end}'
GROUP BY ALL
"""


def temperature_anomaly_sql(start=DEFAULT_START, end=DEFAULT_END, window=12, lag=0,
                            by: Sequence[str] = ()):
    name = temperature_column(window, lag)
    return f"""
WITH w AS ({weekly_mean_temperature_sql(start, end, by)}),
c AS (SELECT *, dbt_max_mean - avg(dbt_max_mean) OVER ({_part(by)}) AS centred FROM w),
r AS (SELECT *, avg(centred) OVER ({_part(by)} ORDER BY year, eweek
                ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW) AS rolled FROM c)
SELECT {_sel(by)}year, eweek, {_lag('rolled', lag, by, 'year, eweek')} AS {name} FROM r
"""


def nino34_sql(start=DEFAULT_START, end=DEFAULT_END, window=12, lag=4):
    name = nino34_column(window, lag)
    return f"""
WITH s AS ({SST_INDEX_SQL}),
r AS (SELECT date, avg(ssta) OVER (ORDER BY date ROWS BETWEEN {window - 1} PRECEDING
                                   AND CURRENT ROW) AS rolled
      FROM s WHERE date >= DATE '{start}' AND date < DATE '{end}')
SELECT isoyear(date) AS year, week(date) AS eweek, {_lag('rolled', lag, (), 'date')} AS {name}
FROM r
"""


def daily_rain_total_sql(start=DEFAULT_START, end=DEFAULT_END, by: Sequence[str] = ()):
    return f"""
SELECT {_sel(by)}date, sum({nan_null('rainfall_amt_total')}) AS rain_total,
       count(*) AS station_rows
FROM rain_obs WHERE date >= DATE '{start}' AND date < DATE '{end}'
GROUP BY ALL
"""


def weekly_dry_days_sql(start=DEFAULT_START, end=DEFAULT_END, by: Sequence[str] = ()):
    return f"""
SELECT {_sel(by)}isoyear(date) AS year, week(date) AS eweek,
       (count(*) FILTER (WHERE rain_total IS NULL OR rain_total = 0))::INTEGER AS dry_days
FROM ({daily_rain_total_sql(start, end, by)})
GROUP BY ALL
"""


def dry_day_feature_sql(start=DEFAULT_START, end=DEFAULT_END, window=12, lag=0,
                        reset_yearly=True, by: Sequence[str] = ()):
    name = dry_days_column(window, lag)
    sum_by = [*by, "year"] if reset_yearly else list(by)
    order = "eweek" if reset_yearly else "year, eweek"
    return f"""
WITH d AS ({weekly_dry_days_sql(start, end, by)}),
r AS (SELECT *, sum(dry_days) OVER ({_part(sum_by)} ORDER BY {order}
                ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW) AS rolled FROM d)
SELECT {_sel(by)}year, eweek, ({_lag('rolled', lag, by, 'year, eweek')})::INTEGER AS {name} FROM r
"""


def feature_window_sweep_sql(start="2010-01-01", end="2024-01-01", windows=(4, 8, 12, 16),
                             lags=(0, 1, 2, 3, 4)):
    parts = []
    for w in windows:
        for lag in lags:
            parts.append(f"SELECT 'max_t' AS feature, {w} AS window, {lag} AS lag, year, eweek, "
                         f"{temperature_column(w, lag)}::DOUBLE AS value FROM "
                         f"({temperature_anomaly_sql(start, end, w, lag)})")
            parts.append(f"SELECT 'nino34', {w}, {lag}, year, eweek, "
                         f"{nino34_column(w, lag)}::DOUBLE FROM ({nino34_sql(start, end, w, lag)})")
            parts.append(f"SELECT 'days_no_rain', {w}, {lag}, year, eweek, "
                         f"{dry_days_column(w, lag)}::DOUBLE FROM "
                         f"({dry_day_feature_sql(start, end, w, lag)})")
    return "\nUNION ALL\n".join(parts)


WEEKLY_MEAN_TEMPERATURE_SQL = weekly_mean_temperature_sql()
TEMPERATURE_ANOMALY_FEATURE_SQL = temperature_anomaly_sql()
NINO34_FEATURE_SQL = nino34_sql()
DAILY_RAIN_TOTAL_SQL = daily_rain_total_sql()
WEEKLY_DRY_DAYS_SQL = weekly_dry_days_sql()
DRY_DAY_FEATURE_SQL = dry_day_feature_sql()
STATION_TEMPERATURE_ANOMALY_SQL = temperature_anomaly_sql(by=("station_id",))
STATION_DRY_DAY_FEATURE_SQL = dry_day_feature_sql(by=("station_id",))
FEATURE_WINDOW_SWEEP_SQL = feature_window_sweep_sql()
