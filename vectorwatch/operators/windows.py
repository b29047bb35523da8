"""Series window operators: centring, rolling frames and lags.

All frames count rows, not calendar weeks, so a missing week does not widen a
frame.  Inputs are weekly (at most 53 rows per series and year), so a window
partitioned only by the series keys stays small even when ``by`` is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(by: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*by).orderBy(*order)


def check_window(window: int) -> None:
    if not isinstance(window, int) or window < 1:
        raise ValueError(f"window must be an integer >= 1, got {window!r}")


def mean_center(col: str, by: Sequence[str] = ()) -> Column:
    """``col`` minus the mean of all its values in the series."""
    return F.col(col) - F.avg(col).over(Window.partitionBy(*by))


def rolling_mean(col: Column | str, window: int, by: Sequence[str],
                 order: Sequence[str | Column]) -> Column:
    """Mean of the current and up to ``window - 1`` earlier rows."""
    check_window(window)
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c).over(series_window(by, order).rowsBetween(1 - window, 0))


def rolling_sum(col: Column | str, window: int, by: Sequence[str],
                order: Sequence[str | Column]) -> Column:
    """Sum of the current and up to ``window - 1`` earlier rows."""
    check_window(window)
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).over(series_window(by, order).rowsBetween(1 - window, 0))


def lagged(col: str, lag: int, by: Sequence[str], order: Sequence[str | Column]) -> Column:
    """The value ``lag`` rows earlier; the first ``lag`` rows get 0.

    A NULL that is shifted stays NULL: the default only fills rows that have no
    row ``lag`` places before them.
    """
    if lag < 0:
        raise ValueError(f"lag must be >= 0, got {lag!r}")
    if lag == 0:
        return F.col(col)
    return F.lag(col, lag, 0).over(series_window(by, order))
