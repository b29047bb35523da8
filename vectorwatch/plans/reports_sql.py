"""Reference SQL (DuckDB dialect) for dashboard datasets, charts and case analytics."""

from __future__ import annotations

from vectorwatch.plans.features_sql import SST_INDEX_SQL, trimmed
from vectorwatch.plans.training_sql import CASE_TABLE_SQL, SITE_ROWS_SQL, SITE_TABLE_SQL

DAILY_RAINFALL_MEAN_SQL = """
SELECT date, avg(rainfall_amt_total) AS avg FROM rain_obs
WHERE date >= DATE '2020-01-01' AND rainfall_amt_total IS NOT NULL
  AND NOT isnan(rainfall_amt_total)
GROUP BY date
"""

DAILY_TEMPERATURE_MEAN_SQL = """
SELECT date, avg(dbt_mean) AS avg FROM temp_obs
WHERE date >= DATE '2020-01-01' AND dbt_mean IS NOT NULL AND NOT isnan(dbt_mean)
GROUP BY date
"""

DAILY_RAINFALL_CHART_SQL = f"""
SELECT date, sum(avg) AS sum_avg FROM ({DAILY_RAINFALL_MEAN_SQL}) GROUP BY date
ORDER BY sum_avg DESC NULLS LAST, date ASC LIMIT 1000
"""

WEEKLY_TEMPERATURE_CHART_SQL = f"""
SELECT date_trunc('week', date)::DATE AS week, avg(avg) AS avg_avg
FROM ({DAILY_TEMPERATURE_MEAN_SQL}) GROUP BY 1
ORDER BY avg_avg DESC NULLS LAST, week ASC LIMIT 1000
"""

SSTA_CHART_SQL = f"""
SELECT date, sum(ssta) AS sum_ssta FROM ({SST_INDEX_SQL}) GROUP BY date
ORDER BY sum_ssta DESC NULLS LAST, date ASC LIMIT 10000
"""

MONTHLY_RELEASES_SQL = f"""
SELECT (year(release_date) * 100 + month(release_date))::INTEGER AS release_time, premise_type,
       sum(total_dwelling)::BIGINT AS ndwellings
FROM ({SITE_TABLE_SQL}) WHERE release_date IS NOT NULL GROUP BY ALL
"""

RELEASE_PIVOT_CHART_SQL = f"""
WITH kept AS (SELECT * FROM ({MONTHLY_RELEASES_SQL})
              ORDER BY ndwellings DESC NULLS LAST, release_time ASC NULLS FIRST,
                       premise_type ASC NULLS FIRST LIMIT 100)
SELECT release_time,
       max(ndwellings) FILTER (WHERE premise_type = 'HDB_RESIDENTIAL') AS HDB_RESIDENTIAL,
       max(ndwellings) FILTER (WHERE premise_type = 'LANDED_RESIDENTIAL') AS LANDED_RESIDENTIAL,
       max(ndwellings) FILTER (WHERE premise_type = 'RCT_RESIDENTIAL') AS RCT_RESIDENTIAL
FROM kept GROUP BY release_time
"""

CHART_TIME_SERIES_SQL = """
SELECT date_trunc('week', date)::DATE AS week, station_id, sum(rainfall_amt_total) AS value
FROM rain_obs
WHERE date >= DATE '2020-01-01' AND rainfall_amt_total IS NOT NULL
  AND NOT isnan(rainfall_amt_total)
GROUP BY ALL ORDER BY value DESC NULLS LAST, week ASC, station_id ASC LIMIT 1000
"""

DAILY_CASE_COUNTS_SQL = f"""
SELECT date, count(*) AS ncases FROM ({CASE_TABLE_SQL})
WHERE date > DATE '2019-01-01' GROUP BY date
"""

CLUSTER_CASE_COUNTS_SQL = f"""
SELECT cluster_id, count(*) AS cases, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT postal) AS postals, count(*) FILTER (WHERE len(serotype) > 0) AS typed
FROM ({CASE_TABLE_SQL}) WHERE cluster_id IS NOT NULL GROUP BY cluster_id
"""

CASE_RESIDENCE_PROFILE_SQL = f"""
SELECT NULLIF(upper({trimmed('residential')}), '') AS residence, year(date)::INTEGER AS year,
       count(*) AS cases
FROM ({CASE_TABLE_SQL}) GROUP BY ALL
"""

COLUMN_PROFILE_SQL = """
SELECT 'case_id' AS column_name, count(*) AS rows, count(*) - count(case_id) AS nulls,
       count(DISTINCT case_id) AS distinct_values, max(case_id) AS max_value FROM case_records
UNION ALL
SELECT 'cluster_id', count(*), count(*) - count(cluster_id), count(DISTINCT cluster_id),
       max(cluster_id) FROM case_records
UNION ALL
SELECT 'onset_date', count(*), count(*) - count(onset_date), count(DISTINCT onset_date),
       strftime(max(onset_date), '%Y-%m-%d') FROM case_records
UNION ALL
SELECT 'serotype', count(*), count(*) - count(serotype), count(DISTINCT serotype),
       max(serotype) FROM case_records
UNION ALL
SELECT 'residential', count(*), count(*) - count(residential), count(DISTINCT residential),
       max(residential) FROM case_records
UNION ALL
SELECT 'postal', count(*), count(*) - count(postal), count(DISTINCT postal),
       CAST(max(postal) AS VARCHAR) FROM case_records
"""

RELEASE_SITE_CASE_COUNTS_SQL = f"""
WITH s AS (SELECT * FROM ({SITE_TABLE_SQL}) WHERE release_date IS NOT NULL),
c AS (SELECT * FROM ({CASE_TABLE_SQL}) WHERE date IS NOT NULL AND postal IS NOT NULL)
SELECT s.postal, s.premise_type, s.release_date, s.total_dwelling,
  (SELECT count(*) FROM c WHERE c.postal = s.postal AND c.date >= s.release_date - 364
                             AND c.date < s.release_date)::BIGINT AS cases_before,
  (SELECT count(*) FROM c WHERE c.postal = s.postal AND c.date >= s.release_date
                             AND c.date < s.release_date + 364)::BIGINT AS cases_after
FROM s
"""

RELEASE_SITE_LOAD_SQL = SITE_TABLE_SQL

RELEASE_ROLLUP_KEEP_UNRELEASED_SQL = f"""
SELECT workbook, postal, sector_id, premise_type, release_date,
       coalesce(sum(total_dwelling), 0)::BIGINT AS total_dwelling
FROM ({SITE_ROWS_SQL})
WHERE postal IS NOT NULL AND premise_type IS NOT NULL AND sector_id IS NOT NULL
GROUP BY workbook, postal, premise_type, sector_id, release_date
"""

SECTOR_RELEASE_EXPOSURE_SQL = f"""
WITH site AS (SELECT sector_id, postal, sum(total_dwelling) AS dwellings, min(release_date) AS released
              FROM ({RELEASE_ROLLUP_KEEP_UNRELEASED_SQL}) GROUP BY ALL),
weeks AS (SELECT unnest(generate_series(DATE '2009-12-28', DATE '2024-12-30', INTERVAL 7 DAY))::DATE AS monday),
exposed AS (SELECT sector_id, monday, sum(dwellings) AS dwellings,
                   coalesce(sum(dwellings) FILTER (WHERE released <= monday), 0) AS begun
            FROM site CROSS JOIN weeks GROUP BY ALL),
counts AS (SELECT sector_id, date_trunc('week', date)::DATE AS monday, count(*) AS n,
                  count(*) FILTER (WHERE released <= date_trunc('week', date)) AS begun
           FROM ({CASE_TABLE_SQL}) JOIN site USING (postal) WHERE date IS NOT NULL GROUP BY ALL)
SELECT sector_id, isoyear(monday) AS year, week(monday) AS eweek, e.begun::BIGINT AS dwellings_released,
       (dwellings - e.begun)::BIGINT AS dwellings_other, coalesce(c.begun, 0)::BIGINT AS cases_released,
       coalesce(n - c.begun, 0)::BIGINT AS cases_other
FROM exposed e LEFT JOIN counts c USING (sector_id, monday)
"""

SITE_RECORD_NORMALIZE_SQL = f"""
SELECT *, (postal IS NOT NULL AND premise_type IS NOT NULL AND sector_id IS NOT NULL
           AND release_date IS NOT NULL) AS valid
FROM ({SITE_ROWS_SQL})
"""

SST_INDEX_REFRESH_SQL = SST_INDEX_SQL
