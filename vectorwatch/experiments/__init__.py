"""Forecasting experiments, each described by a TOML file: dates, model terms and priors.

A term is named after its column.  ``model`` is its kind (see
``vectorwatch.operators.negbin.MODELS``), ``bins`` the number of equal-width bins
its values are grouped into, ``levels`` the number of its levels where the data may
not show all of them, and ``scaled`` gives its effects unit variance at precision 1.
A term may have a ``prior`` of its own.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path


@dataclass(frozen=True)
class Term:
    """One additive term; its prior says P(standard deviation > ``bound``) = ``chance``."""

    name: str
    model: str
    bound: float
    chance: float
    bins: int | None = None
    levels: int | None = None
    scaled: bool = False


@dataclass(frozen=True)
class Experiment:
    name: str
    train: tuple[str, str]
    test: tuple[str, str]
    terms: tuple[Term, ...]
    intercept_precision: float
    dispersion_rate: float

    @property
    def bins(self) -> dict[str, int]:
        """The binned covariates and their numbers of bins."""
        return {term.name: term.bins for term in self.terms if term.bins}


def parse_experiment(text: str) -> Experiment:
    """An experiment from the text of its TOML file; the date ranges are half-open."""
    settings = tomllib.loads(text)
    terms = []
    for name, term in settings["terms"].items():
        prior = settings["prior"] | term.pop("prior", {})
        terms.append(Term(name=name, bound=prior["bound"], chance=prior["chance"], **term))
    return Experiment(settings["name"], tuple(settings["train"]), tuple(settings["test"]), tuple(terms),
                      settings["intercept_precision"], settings["dispersion_rate"])


def read_experiment(path: str) -> Experiment:
    """An experiment from a TOML file of one's own."""
    return parse_experiment(Path(path).read_text(encoding="utf-8"))


SHORT = parse_experiment(files(__name__).joinpath("short.toml").read_text(encoding="utf-8"))
LONG = parse_experiment(files(__name__).joinpath("long.toml").read_text(encoding="utf-8"))
