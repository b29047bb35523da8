"""Reference SQL (DuckDB dialect) for covariate binning and the design table."""

from __future__ import annotations

from vectorwatch.plans.model import BIN_COLUMNS, BINS
from vectorwatch.plans.training_sql import LABEL_MASKING_SQL

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, year, eweek, CAST({f} AS DOUBLE) AS value, {n} AS n FROM m"
    for f, n in BINS.items())

COVARIATE_BINNING_SQL = f"""
WITH m AS ({LABEL_MASKING_SQL}),
long AS ({_LONG}),
st AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
b AS (SELECT long.*, CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 1
                          ELSE least(greatest(ceil((value - lo) / ((hi - lo) / n)), 1), n)
                     END::INTEGER AS bin
      FROM long JOIN st USING (feature)),
med AS (SELECT feature, bin, median(value) AS bin_value FROM b WHERE bin IS NOT NULL
        GROUP BY feature, bin)
SELECT b.feature, b.year, b.eweek, b.value, b.bin, med.bin_value
FROM b LEFT JOIN med ON b.feature = med.feature AND b.bin = med.bin
"""

_PIVOT = ",\n".join(
    f"max(bin) FILTER (WHERE feature = '{f}') AS {BIN_COLUMNS[f]}" for f in BINS)

MODEL_DESIGN_TABLE_SQL = f"""
WITH m AS ({LABEL_MASKING_SQL}),
bins AS (SELECT year, eweek, {_PIVOT} FROM ({COVARIATE_BINNING_SQL}) GROUP BY year, eweek)
SELECT m.year, m.eweek, m.cases, ln(m.population / 100000.0) AS offset,
       {", ".join(f"bins.{c}" for c in BIN_COLUMNS.values())},
       m.year AS year_level, m.eweek AS week_level
FROM m LEFT JOIN bins ON m.year = bins.year AND m.eweek = bins.eweek
"""
