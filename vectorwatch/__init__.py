"""vectorwatch: Spark jobs for mosquito-borne disease surveillance.

The library turns raw weather, sea-surface-temperature, release-site and case
files into keyed tables, derives weekly features (temperature anomalies, dry-day
counts, time since the dominant strain changed), assembles training sets,
produces dashboard aggregates and fits negative-binomial additive models that
forecast weekly case counts with uncertainty intervals.

Every operator is a function from DataFrame to DataFrame.  Series operators take
``by``: an empty tuple gives the single national series and a list of key
columns runs many series side by side in one plan.
"""

from vectorwatch.session import build_session, store_root

__all__ = ["build_session", "store_root"]
