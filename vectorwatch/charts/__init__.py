"""Dashboard charts, each described by a TOML file: dataset, time column and grain, metric, series and row limit."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from importlib.resources import files


@dataclass(frozen=True)
class Chart:
    name: str
    dataset: str
    time: str
    grain: str
    metric: str
    aggregate: str
    row_limit: int
    series: str | None = None


def parse_chart(text: str) -> Chart:
    """A chart from the text of its TOML file."""
    return Chart(**tomllib.loads(text))


DASHBOARD = tuple(parse_chart(files(__name__).joinpath(f"{name}.toml").read_text(encoding="utf-8"))
                  for name in ("daily_rainfall", "temperature", "ssta", "releases"))
