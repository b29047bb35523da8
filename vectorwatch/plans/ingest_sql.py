"""Reference SQL (DuckDB dialect) for landed-row parsing, loads and audits."""

from __future__ import annotations

from vectorwatch.plans.features_sql import trimmed
from vectorwatch.plans.training_sql import national_training_set_sql

_DECIMAL = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
_SLASH = r"'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"


def _num(col: str) -> str:
    t = trimmed(col)
    return f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN CAST({t} AS DOUBLE) END"


def _ranged(table: str) -> str:
    """Landed rows with the file's range and both slash readings of the day."""
    return f"""
SELECT *,
  try_strptime(NULLIF(regexp_extract(file_name, '([0-9]{{8}})-([0-9]{{8}})', 1), ''),
               '%Y%m%d')::DATE AS rs,
  try_strptime(NULLIF(regexp_extract(file_name, '([0-9]{{8}})-([0-9]{{8}})', 2), ''),
               '%Y%m%d')::DATE AS re,
  CASE WHEN regexp_matches(date_text, {_SLASH})
       THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS df,
  CASE WHEN regexp_matches(date_text, {_SLASH})
       THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS mf
FROM {table}
"""


_DATE = "CASE WHEN df BETWEEN rs AND re THEN df WHEN mf BETWEEN rs AND re THEN mf END"
_RULE = ("CASE WHEN df BETWEEN rs AND re THEN 'day_first' "
         "WHEN mf BETWEEN rs AND re THEN 'month_first' ELSE 'none' END")
_STATION = f"NULLIF(upper({trimmed('station_code')}), '')"

RAIN_BATCH_PARSE_SQL = f"""
SELECT file_name, row_no, {_STATION} AS station_id, {_DATE} AS date,
       {_num('amount_text')} AS rainfall_amt_total, {_num('duration_text')} AS rainfall_duration_min
FROM ({_ranged('rain_batch')})
"""

TEMP_BATCH_PARSE_SQL = f"""
SELECT file_name, row_no, {_STATION} AS station_id, {_DATE} AS date,
       {_num('max_text')} AS dbt_max, {_num('min_text')} AS dbt_min,
       {_num('mean_text')} AS dbt_mean, {_num('rh_mean_text')} AS rh_mean
FROM ({_ranged('temp_batch')})
"""

FILENAME_DATE_REPAIR_SQL = f"""
SELECT 'rain' AS source, file_name, row_no, date_text, rs AS range_start, re AS range_end,
       {_DATE} AS date, {_RULE} AS rule FROM ({_ranged('rain_batch')})
UNION ALL
SELECT 'temp', file_name, row_no, date_text, rs, re, {_DATE}, {_RULE}
FROM ({_ranged('temp_batch')})
"""

NULL_DATE_AUDIT_SQL = f"""
WITH r AS (
  SELECT 'rain' AS source, file_name, {_DATE} AS date, (df IS NOT NULL OR mf IS NOT NULL) AS ok
  FROM ({_ranged('rain_batch')})
  UNION ALL
  SELECT 'temp', file_name, {_DATE}, (df IS NOT NULL OR mf IS NOT NULL)
  FROM ({_ranged('temp_batch')}))
SELECT source, file_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) FILTER (WHERE date IS NULL AND ok) AS out_of_range,
       count(*) FILTER (WHERE date IS NULL AND NOT ok) AS unreadable
FROM r GROUP BY source, file_name
"""


def _first_rows(parse_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY file_name, row_no) AS rn
  FROM ({parse_sql}) WHERE date IS NOT NULL) WHERE rn = 1
"""


FIRST_ROW_PER_STATION_DAY_SQL = f"""
SELECT station_id, date, file_name, row_no, rainfall_amt_total, rainfall_duration_min
FROM ({_first_rows(RAIN_BATCH_PARSE_SQL)})
"""

REPEATED_KEY_AUDIT_SQL = f"""
WITH p AS (SELECT * FROM ({RAIN_BATCH_PARSE_SQL}) WHERE date IS NOT NULL),
k AS (SELECT station_id, date, count(*) AS key_rows,
             count(DISTINCT (rainfall_amt_total, rainfall_duration_min)) AS distinct_values
      FROM p GROUP BY station_id, date HAVING count(*) > 1)
SELECT p.station_id, p.date, p.file_name, p.row_no, p.rainfall_amt_total,
       p.rainfall_duration_min, k.key_rows, k.distinct_values
FROM p JOIN k ON p.station_id IS NOT DISTINCT FROM k.station_id AND p.date = k.date
"""

IDENTICAL_ROW_REMOVAL_SQL = """
SELECT file_name, row_no, station_code, date_text, amount_text, duration_text, count(*) AS copies
FROM rain_batch GROUP BY ALL
"""

RAINFALL_KEYED_UPSERT_SQL = f"""
SELECT f.station_id, f.date, CASE WHEN o.station_id IS NULL THEN 'insert' ELSE 'skip' END AS action,
       f.rainfall_amt_total,
       CASE WHEN o.station_id IS NOT NULL THEN o.rainfall_amt_total END AS stored_amt,
       CASE WHEN o.station_id IS NOT NULL
            THEN f.rainfall_amt_total IS DISTINCT FROM o.rainfall_amt_total END AS differs
FROM ({FIRST_ROW_PER_STATION_DAY_SQL}) f
LEFT JOIN rain_obs o ON f.station_id = o.station_id AND f.date = o.date
"""

RAINFALL_CONSOLIDATION_SQL = f"""
SELECT station_id, date, rainfall_amt_total, rainfall_duration_min FROM rain_obs
UNION ALL
SELECT f.station_id, f.date, f.rainfall_amt_total, f.rainfall_duration_min
FROM ({FIRST_ROW_PER_STATION_DAY_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM rain_obs o WHERE o.station_id = f.station_id AND o.date = f.date)
"""

TEMPERATURE_CONSOLIDATION_SQL = f"""
SELECT station_id, date, dbt_max, dbt_min, dbt_mean, rh_max, rh_min, rh_mean FROM temp_obs
UNION ALL
SELECT f.station_id, f.date, f.dbt_max, f.dbt_min, f.dbt_mean, NULL::DOUBLE, NULL::DOUBLE,
       f.rh_mean
FROM ({_first_rows(TEMP_BATCH_PARSE_SQL)}) f
WHERE NOT EXISTS (SELECT 1 FROM temp_obs o WHERE o.station_id = f.station_id AND o.date = f.date)
"""


def _with_landed(stored: str, parse_sql: str, values: str) -> str:
    """A stored weather table plus the first landed row of every station-day it lacks."""
    ranks = ", ".join(f"{v} NULLS LAST" for v in values.split(", "))
    return f"""
SELECT station_id, date, {values} FROM {stored}
UNION ALL
SELECT station_id, date, {values} FROM (
  SELECT * FROM ({parse_sql}) WHERE station_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY file_name, row_no, {ranks}) = 1) f
WHERE NOT EXISTS (SELECT 1 FROM {stored} o WHERE o.station_id = f.station_id AND o.date = f.date)
"""


# The national training set on the weather tables after their update.
CURRENT_TRAINING_SET_REFRESH_SQL = f"""
WITH rain_now AS ({_with_landed("rain_obs", RAIN_BATCH_PARSE_SQL, "rainfall_amt_total, rainfall_duration_min")}),
temp_now AS ({_with_landed("temp_obs", TEMP_BATCH_PARSE_SQL, "dbt_max, dbt_min, dbt_mean")})
""" + (national_training_set_sql("2020-01-01", "2024-12-30")
       .replace("rain_obs", "rain_now").replace("temp_obs", "temp_now"))


def _validation(table: str, measures: list[str], min_max: tuple[str, str] | None) -> str:
    nan_any = " OR ".join(f"coalesce(isnan({m}), false)" for m in measures)
    all_null = " AND ".join(f"{m} IS NULL" for m in measures)
    rows = [
        f"SELECT '{table}' AS table_name, 'null_key' AS \"check\", "
        f"count(*) FILTER (WHERE station_id IS NULL OR date IS NULL) AS violations FROM {table}",
        f"SELECT '{table}', 'repeated_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n "
        f"FROM {table} WHERE station_id IS NOT NULL AND date IS NOT NULL "
        f"GROUP BY station_id, date HAVING count(*) > 1)",
        f"SELECT '{table}', 'nan_value', count(*) FILTER (WHERE {nan_any}) FROM {table}",
        f"SELECT '{table}', 'null_value', count(*) FILTER (WHERE {all_null}) FROM {table}",
    ]
    if min_max:
        lo, hi = min_max
        rows.append(
            f"SELECT '{table}', 'min_above_max', count(*) FILTER (WHERE {lo} IS NOT NULL AND "
            f"{hi} IS NOT NULL AND NOT isnan({lo}) AND NOT isnan({hi}) AND {lo} > {hi}) "
            f"FROM {table}")
    return "\nUNION ALL\n".join(rows)


STORED_KEY_VALIDATION_SQL = (
    "SELECT table_name, \"check\", violations::BIGINT AS violations FROM ("
    + _validation("rain_obs", ["rainfall_amt_total", "rainfall_duration_min"], None)
    + "\nUNION ALL\n"
    + _validation("temp_obs", ["dbt_max", "dbt_min", "dbt_mean", "rh_max", "rh_min", "rh_mean"],
                  ("dbt_min", "dbt_max"))
    + ")")

STATION_COVERAGE_SQL = """
SELECT 'rain_obs' AS table_name, station_id, year(date)::INTEGER AS year, count(*) AS days,
       count(*) FILTER (WHERE rainfall_amt_total IS NOT NULL AND NOT isnan(rainfall_amt_total))
       AS valid_days, min(date) AS first_date, max(date) AS last_date
FROM rain_obs GROUP BY ALL
UNION ALL
SELECT 'temp_obs', station_id, year(date)::INTEGER, count(*),
       count(*) FILTER (WHERE dbt_mean IS NOT NULL AND NOT isnan(dbt_mean)), min(date), max(date)
FROM temp_obs GROUP BY ALL
"""

CASE_STREAM_WEEKLY_COUNTS_SQL = """
SELECT isoyear(onset_date)::INTEGER AS year, week(onset_date)::INTEGER AS eweek,
       count(DISTINCT case_id) AS cases
FROM case_records WHERE onset_date IS NOT NULL GROUP BY ALL
"""
