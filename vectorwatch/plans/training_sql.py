"""Reference SQL (DuckDB dialect) for the case table, strain feature and training sets."""

from __future__ import annotations

from vectorwatch.functions.weeks import iso_yyyyww_of
from vectorwatch.plans.features import DEFAULT_END, DEFAULT_START
from vectorwatch.plans.features_sql import (dry_day_feature_sql, nino34_sql,
                                            temperature_anomaly_sql, trimmed)

# The keyed case table: typed rows, exact repeats once, conflicting ids left out.
CASE_TABLE_SQL = f"""
WITH norm AS (
  SELECT case_id,
         CASE WHEN TRY_CAST({trimmed('cluster_id')} AS BIGINT) <> 0
              THEN TRY_CAST({trimmed('cluster_id')} AS BIGINT) END AS cluster_id,
         onset_date AS date,
         CASE WHEN serotype IS NULL OR {trimmed('serotype')} = '' THEN []::INTEGER[]
              ELSE list_filter(list_transform(string_split({trimmed('serotype')}, ','),
                                              lambda x: TRY_CAST({trimmed('x')} AS INTEGER)),
                               lambda x: x IS NOT NULL) END AS serotype,
         residential, postal::BIGINT AS postal
  FROM case_records),
dist AS (SELECT DISTINCT * FROM norm)
SELECT * FROM dist
WHERE case_id IN (SELECT case_id FROM dist GROUP BY case_id HAVING count(*) = 1)
"""

SEROTYPE_WEEKLY_SQL = f"""
WITH cases AS ({CASE_TABLE_SQL}),
dated AS (SELECT *, date_trunc('week', date)::DATE AS week FROM cases WHERE date IS NOT NULL),
wk AS (SELECT week, count(*) AS cases_total,
              count(*) FILTER (WHERE len(serotype) > 0) AS cases_serotyped
       FROM dated GROUP BY week),
st AS (SELECT week, k, count(*) AS serotype_count
       FROM (SELECT week, unnest(list_distinct(serotype)) AS k FROM dated) GROUP BY week, k)
SELECT wk.week AS date, CASE WHEN st.k IS NOT NULL THEN 'D' || st.k END AS serotype_strain,
       coalesce(st.serotype_count, 0)::BIGINT AS serotype_count,
       wk.cases_total::BIGINT AS cases_total, wk.cases_serotyped::BIGINT AS cases_serotyped
FROM wk LEFT JOIN st ON wk.week = st.week
"""


def tied_leading_strains_sql(start=DEFAULT_START, end=DEFAULT_END):
    return f"""
WITH sw AS ({SEROTYPE_WEEKLY_SQL}),
t AS (SELECT * FROM sw WHERE serotype_strain IS NOT NULL
      AND date >= DATE '{start}' AND date < DATE '{end}'),
m AS (SELECT date, max(serotype_count) AS top FROM t GROUP BY date),
l AS (SELECT t.date, list_sort(list_distinct(list(CAST(replace(t.serotype_strain, 'D', '')
                                                        AS INTEGER)))) AS leaders
      FROM t JOIN m ON t.date = m.date AND t.serotype_count = m.top GROUP BY t.date)
SELECT date, leaders, len(leaders)::INTEGER AS n_leaders FROM l
"""


def dominant_strain_sql(start=DEFAULT_START, end=DEFAULT_END):
    return f"""
WITH l AS ({tied_leading_strains_sql(start, end)}),
p AS (SELECT *, lag(leaders) OVER (ORDER BY date) AS prev FROM l),
d AS (SELECT date, CASE WHEN len(leaders) >= 2 AND prev IS NOT NULL AND len(prev) = 1
                         AND list_contains(leaders, prev[1]) THEN prev ELSE leaders END AS dominant
      FROM p)
SELECT date, dominant, (lag(dominant) OVER (ORDER BY date) IS DISTINCT FROM dominant) AS switched
FROM d
"""


def days_since_switch_sql(start=DEFAULT_START, end=DEFAULT_END):
    return f"""
WITH s AS ({dominant_strain_sql(start, end)}),
n AS (SELECT *, row_number() OVER (ORDER BY date) AS rn FROM s)
SELECT isoyear(date) AS year, week(date) AS eweek, date,
       (7 * (rn - max(CASE WHEN switched THEN rn END)
             OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))::INTEGER
       AS days_since_switch
FROM n
"""


def weekly_case_target_sql(start=DEFAULT_START, end=DEFAULT_END):
    return f"""
SELECT isoyear(date) AS year, week(date) AS eweek, max(cases_total)::BIGINT AS cases
FROM ({SEROTYPE_WEEKLY_SQL})
WHERE date >= DATE '{start}' AND date < DATE '{end}'
GROUP BY date
"""


def national_training_set_sql(start=DEFAULT_START, end=DEFAULT_END):
    return f"""
SELECT t.year, t.eweek, t.max_t_scale_12_wk_avg_0,
       coalesce(s.days_since_switch, 0)::INTEGER AS days_since_switch,
       n.nino34_12_wk_avg_4, d.days_no_rain_12_wk_total_0,
       c.cases::BIGINT AS cases, p.population::BIGINT AS population,
       (date_trunc('week', make_date(t.year, 1, 4))::DATE + (7 * (t.eweek - 1))::INTEGER)
       AS date
FROM ({temperature_anomaly_sql(start, end, 12, 0)}) t
LEFT JOIN ({nino34_sql(start, end, 12, 4)}) n ON t.year = n.year AND t.eweek = n.eweek
LEFT JOIN ({dry_day_feature_sql(start, end, 12, 0)}) d ON t.year = d.year AND t.eweek = d.eweek
LEFT JOIN ({days_since_switch_sql(start, end)}) s ON t.year = s.year AND t.eweek = s.eweek
LEFT JOIN ({weekly_case_target_sql(start, end)}) c ON t.year = c.year AND t.eweek = c.eweek
LEFT JOIN population p ON t.year = p.year
"""


def label_masking_sql(train=("2020-01-01", "2022-12-31"), test=("2023-01-01", "2023-12-31"),
                      outside="keep"):
    tr0, tr1 = iso_yyyyww_of(train[0]), iso_yyyyww_of(train[1])
    te0, te1 = iso_yyyyww_of(test[0]), iso_yyyyww_of(test[1])
    other = "cases" if outside == "keep" else "NULL"
    return f"""
WITH b AS (SELECT *, year * 100 + eweek AS yearmonth FROM ({national_training_set_sql()}))
SELECT year, eweek, yearmonth::INTEGER AS yearmonth, max_t_scale_12_wk_avg_0, days_since_switch,
       nino34_12_wk_avg_4, days_no_rain_12_wk_total_0,
       (CASE WHEN yearmonth >= {tr0} AND yearmonth < {tr1} THEN cases
             WHEN yearmonth >= {te0} AND yearmonth < {te1} THEN NULL
             ELSE {other} END)::BIGINT AS cases,
       cases AS cases_actual, population, date
FROM b
"""


def population_lookup_sql(start="2010-01-01", end="2025-01-01"):
    return f"""
SELECT c.year, c.eweek, c.cases, p.population::BIGINT AS population,
       ln(p.population / 100000.0) AS offset, c.cases * 100000.0 / p.population AS rate
FROM ({weekly_case_target_sql(start, end)}) c LEFT JOIN population p ON c.year = p.year
"""


# The site table: yyyy-MM-dd release dates, per-workbook groups of complete
# site keys, dwellings summed (0 when all are NULL).
SITE_ROWS_SQL = r"""
SELECT workbook, row_no, postal::BIGINT AS postal, premise_type, sector_id,
       CASE WHEN regexp_matches(release_date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(release_date_text, '%Y-%m-%d')::DATE END AS release_date,
       total_dwelling::INTEGER AS total_dwelling
FROM release_sites
"""

SITE_TABLE_SQL = f"""
SELECT postal, sector_id, premise_type, release_date,
       coalesce(sum(total_dwelling), 0)::BIGINT AS total_dwelling
FROM ({SITE_ROWS_SQL})
WHERE postal IS NOT NULL AND premise_type IS NOT NULL AND sector_id IS NOT NULL
  AND release_date IS NOT NULL
GROUP BY workbook, postal, premise_type, sector_id, release_date
"""

SECTOR_WEEKLY_CASES_SQL = f"""
SELECT s.sector_id, isoyear(c.date) AS year, week(c.date) AS eweek, count(*)::BIGINT AS cases,
       (count(*) FILTER (WHERE len(c.serotype) > 0))::BIGINT AS typed
FROM ({CASE_TABLE_SQL}) c JOIN ({SITE_TABLE_SQL}) s ON c.postal = s.postal
WHERE c.date IS NOT NULL AND c.postal IS NOT NULL
GROUP BY ALL
"""


def sector_training_set_sql(start=DEFAULT_START, end=DEFAULT_END):
    return f"""
WITH nat AS ({national_training_set_sql(start, end)}),
sw AS ({SECTOR_WEEKLY_CASES_SQL}),
sectors AS (SELECT DISTINCT sw.sector_id FROM sw JOIN nat ON sw.year = nat.year
                                                      AND sw.eweek = nat.eweek)
SELECT sectors.sector_id, nat.year, nat.eweek, nat.max_t_scale_12_wk_avg_0,
       nat.days_since_switch, nat.nino34_12_wk_avg_4, nat.days_no_rain_12_wk_total_0,
       sw.cases, nat.population, nat.date
FROM sectors CROSS JOIN nat
LEFT JOIN sw ON sw.sector_id = sectors.sector_id AND sw.year = nat.year AND sw.eweek = nat.eweek
"""


CASE_LINE_LIST_LOAD_SQL = CASE_TABLE_SQL
SEROTYPE_WEEKLY_BUILD_SQL = SEROTYPE_WEEKLY_SQL
TIED_LEADING_STRAINS_SQL = tied_leading_strains_sql()
DOMINANT_STRAIN_SQL = dominant_strain_sql()
DAYS_SINCE_SWITCH_FEATURE_SQL = days_since_switch_sql()
WEEKLY_CASE_TARGET_SQL = weekly_case_target_sql()
NATIONAL_TRAINING_SET_SQL = national_training_set_sql()
LONG_EXPERIMENT_TRAINING_SET_SQL = national_training_set_sql("2010-01-01", "2023-12-31")
TRAINING_SET_CSV_EXPORT_SQL = NATIONAL_TRAINING_SET_SQL
LABEL_MASKING_SQL = label_masking_sql()
POPULATION_LOOKUP_SQL = population_lookup_sql()
SECTOR_TRAINING_SET_SQL = sector_training_set_sql()
