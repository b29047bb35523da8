"""The weekly sea-surface-temperature index text file.

The file has four preamble lines, then one line per week: a day ``ddMMMyyyy``
and four value-anomaly pairs separated by runs of five spaces.  A negative
anomaly is fused to its value by the minus sign (``26.5-0.2``).  The third pair
is the index region used downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREAMBLE_LINES = 4
# A data line starts, after leading spaces, with a day such as 02SEP1981.
DATA_LINE_PATTERN = r"^\s*[0-9]{2}[A-Z]{3}[0-9]{4}"
FIELD_SEPARATOR = "     "
INDEX_FIELD = 4
NUMBER = r"-?[0-9]+[.][0-9]+"


def parse_index_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` rows to one ``(date, sst, ssta)`` row per week."""
    data = lines.filter((F.col("line_no") > PREAMBLE_LINES)
                        & F.col("line").rlike(DATA_LINE_PATTERN))
    fields = F.split(F.regexp_replace("line", r"^\s+", ""), FIELD_SEPARATOR)
    pair = F.try_element_at(fields, F.lit(INDEX_FIELD))
    parsed = data.select(
        F.try_to_date(F.try_element_at(fields, F.lit(1)), "ddMMMyyyy").alias("date"),
        F.regexp_extract(pair, rf"^\s*({NUMBER})", 1).alias("sst_text"),
        F.regexp_extract(pair, rf"^\s*{NUMBER}\s*({NUMBER})", 1).alias("ssta_text"),
    )
    typed = parsed.select(
        "date",
        F.when(F.col("sst_text") != "", F.col("sst_text").try_cast("double")).alias("sst"),
        F.when(F.col("ssta_text") != "", F.col("ssta_text").try_cast("double")).alias("ssta"),
    ).filter(F.col("date").isNotNull())
    return typed.dropDuplicates(["date", "sst", "ssta"])
