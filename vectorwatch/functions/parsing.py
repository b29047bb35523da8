"""Text-to-value repairs for landed files, as native Column expressions.

Every function returns NULL instead of raising on bad input, so a malformed
row never fails a whole load; the callers count and report those NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vectorwatch.functions.weeks import ColumnOrName, _col

# A decimal number as typed in the weather files: optional sign, digits and an
# optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A slash date with one or two digit day and month and a four digit year.
SLASH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The inclusive date range written into landed weekly file names.
FILE_RANGE_PATTERN = r"([0-9]{8})-([0-9]{8})"


# White space trimmed from both ends of text fields: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: ColumnOrName) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def station_id(code: ColumnOrName) -> Column:
    """Station code as typed to the stored id: trimmed, upper-cased, '' to NULL."""
    return blank_to_null(F.upper(strip_ws(code)))


def decimal_text(c: ColumnOrName) -> Column:
    """Trimmed decimal text to double; anything else ('', '-', 'na', NULL) to NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN readings become NULL so that aggregates skip them."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def valid_measure(c: ColumnOrName) -> Column:
    """True when a reading is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def iso_date_text(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text to a date; other text or an impossible date to NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def file_range_start(file_name: ColumnOrName) -> Column:
    s = F.regexp_extract(_col(file_name), FILE_RANGE_PATTERN, 1)
    return F.when(s != "", F.try_to_date(s, "yyyyMMdd"))


def file_range_end(file_name: ColumnOrName) -> Column:
    s = F.regexp_extract(_col(file_name), FILE_RANGE_PATTERN, 2)
    return F.when(s != "", F.try_to_date(s, "yyyyMMdd"))


def day_first(text: ColumnOrName) -> Column:
    t = _col(text)
    return F.when(t.rlike(SLASH_DATE_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def month_first(text: ColumnOrName) -> Column:
    t = _col(text)
    return F.when(t.rlike(SLASH_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def _inside(d: Column, start: Column, end: Column) -> Column:
    return d.isNotNull() & start.isNotNull() & end.isNotNull() & (d >= start) & (d <= end)


def repaired_date(text: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Resolve ``d/M/yyyy`` versus ``M/d/yyyy`` with the file's inclusive range.

    The day-first reading wins when it falls inside the range, otherwise the
    month-first reading when it does, otherwise NULL.
    """
    start, end = _col(start), _col(end)
    dfirst, mfirst = day_first(text), month_first(text)
    return (F.when(_inside(dfirst, start, end), dfirst)
            .when(_inside(mfirst, start, end), mfirst))


def repair_rule(text: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Which reading :func:`repaired_date` used: 'day_first', 'month_first' or 'none'."""
    start, end = _col(start), _col(end)
    dfirst, mfirst = day_first(text), month_first(text)
    return (F.when(_inside(dfirst, start, end), F.lit("day_first"))
            .when(_inside(mfirst, start, end), F.lit("month_first"))
            .otherwise(F.lit("none")))


def readable_slash_date(text: ColumnOrName) -> Column:
    """True when the text is a real date in either slash reading."""
    return day_first(text).isNotNull() | month_first(text).isNotNull()


def serotype_list(text: ColumnOrName) -> Column:
    """``"1, 3"`` to ``[1, 3]`` in written order; NULL or empty text to ``[]``."""
    t = strip_ws(text)
    parts = F.transform(F.split(t, ","), lambda p: strip_ws(p).try_cast("int"))
    parsed = F.filter(parts, lambda x: x.isNotNull())
    return (F.when(t.isNull() | (t == ""), F.array().cast("array<int>"))
            .otherwise(parsed))


def cluster_number(text: ColumnOrName) -> Column:
    """Cluster id text to an integer; '0', NULL or non-integer text to NULL."""
    n = strip_ws(text).try_cast("bigint")
    return F.when(n != 0, n)


def strain_number(code: ColumnOrName) -> Column:
    """Strain code ``'D2'`` to ``2``."""
    return F.regexp_replace(_col(code), "^D", "").try_cast("int")


def strain_code(k: ColumnOrName) -> Column:
    """Strain number ``2`` to ``'D2'``."""
    return F.concat(F.lit("D"), _col(k).cast("string"))
