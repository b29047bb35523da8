"""Fitting steps of the negative-binomial additive model, from summed statistics.

The model for weekly counts ``y`` is

    y ~ NegativeBinomial(mean mu, variance mu + mu^2 / size)
    log mu = offset + intercept + sum of term effects at the row's levels

where an experiment declares the terms: their kinds (``MODELS``), bins and priors.
The settings (one precision per term and the size) are not fixed at their best
values but integrated over: from the highest point of their posterior, a small grid
of settings spreads along its axes, and each point is fitted and weighted.

Spark sums the statistics over the rows (see ``plans/model.py``); what is left here
are matrices of one row per coefficient, whatever the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from vectorwatch.experiments import Experiment

# ------------------------------------------------------------------ terms


def random_walk(locations: np.ndarray) -> tuple[np.ndarray, int, bool]:
    """Second-order random walk over any locations: the integrated squared second
    derivative of the piecewise-linear interpolant."""
    n = len(locations)
    if n < 3:
        return np.zeros((n, n)), 0, True
    gaps = np.maximum(np.diff(locations), 1e-9)
    second = np.zeros((n - 2, n))
    for i, (left, right) in enumerate(zip(gaps, gaps[1:])):
        second[i, i:i + 3] = np.array([1 / left, -1 / left - 1 / right, 1 / right]) * math.sqrt(2 / (left + right))
    return second.T @ second, n - 2, True


def cyclic_walk(locations: np.ndarray) -> tuple[np.ndarray, int, bool]:
    """Second-order random walk over equally spaced levels whose last meets the first."""
    eye = np.eye(len(locations))
    second = eye - 2 * np.roll(eye, 1, axis=1) + np.roll(eye, 2, axis=1)
    return second.T @ second, len(locations) - 1, True


def independent(locations: np.ndarray) -> tuple[np.ndarray, int, bool]:
    """Effects without any order."""
    return np.eye(len(locations)), len(locations), False


# Each gives the structure of a term's precision matrix, its rank, and whether its effects sum to zero.
MODELS = {"rw2": random_walk, "cyclic_rw2": cyclic_walk, "iid": independent}


@dataclass(frozen=True)
class Slots:
    """Where the coefficients lie: the intercept, then the levels of each term.

    ``levels`` has the first and the last level that the data hold of each term
    without bins.
    """

    experiment: Experiment
    levels: dict[str, tuple[int, int]]

    @property
    def terms(self) -> dict[str, tuple[int, int, int]]:
        """First slot, number of slots and first level of each term."""
        starts, start = {}, 1
        for term in self.experiment.terms:
            first, last = (1, term.bins or term.levels) if term.bins or term.levels else self.levels[term.name]
            starts[term.name] = (start, last - first + 1, first)
            start += last - first + 1
        return starts

    @property
    def count(self) -> int:
        return 1 + sum(size for _, size, _ in self.terms.values())


def structures(slots: Slots, locations: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Structure matrix and rank of every term, and the fixed part of the prior precision.

    ``locations`` has the place of every coefficient but the intercept, NaN for an
    empty bin, whose coefficient stays 0.
    """
    n = slots.count
    fixed = np.eye(n) * 1e-6
    fixed[0, 0] = slots.experiment.intercept_precision
    parts, ranks = [], []
    for term in slots.experiment.terms:
        start, size, _ = slots.terms[term.name]
        used = np.arange(start, start + size)
        empty = used[np.isnan(locations[used - 1])]
        fixed[empty, empty] = 1.0
        used = np.setdiff1d(used, empty)
        part, rank, centred = MODELS[term.model](locations[used - 1])
        if term.scaled and rank:
            # Scaled so that the marginal variances have a geometric mean of 1.
            variances = np.diag(np.linalg.pinv(part, rcond=1e-10))
            part = part * math.exp(np.log(variances[variances > 0]).mean())
        if centred and len(used):
            # A large penalty on the effects' sum pins it to zero.
            fixed[np.ix_(used, used)] += 1e4 / len(used)
        whole = np.zeros((n, n))
        whole[np.ix_(used, used)] = part
        parts.append(whole)
        ranks.append(rank)
    return parts, np.array(ranks, float), fixed


# ------------------------------------------------------------------ steps


@dataclass
class Sums:
    """Statistics of the labelled rows at some coefficients and size, summed over the rows.

    ``gram`` is ``X'WX``; ``gram_1`` and ``gram_2`` are its derivatives in log size.
    ``score`` is the likelihood's slope in the coefficients and ``score_1`` its
    derivative in log size; ``likelihood`` has the log-likelihood and its first two
    derivatives in log size.
    """

    gram: np.ndarray
    gram_1: np.ndarray
    gram_2: np.ndarray
    score: np.ndarray
    score_1: np.ndarray
    likelihood: np.ndarray


@dataclass
class Point:
    """Coefficients at some settings (log precisions, then log size).

    ``log_weight`` is None until the settings are final, and then holds the point's
    share in the integration.  ``reach`` bounds the next change of the settings.
    """

    beta: np.ndarray
    settings: np.ndarray
    reach: float = 1.0
    value: float = -math.inf
    log_weight: float | None = None
    covariance: np.ndarray | None = None


def _log_priors(settings: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Value, slope and curvature in ``log v`` of exponential priors on ``v ** -0.5``."""
    pull = rates / 2 * np.exp(-settings / 2)
    return np.array([np.log(rates / 2) - settings / 2 - 2 * pull, pull - 0.5, -pull / 2])


def design(factors: int) -> np.ndarray:
    """Two-level points (1 or -1 per factor) in which no factor is mixed up with a pair of others."""
    order = 1 << max(factors - 1, 0).bit_length()
    signs = np.array([[(-1) ** (i & j).bit_count() for j in range(factors)] for i in range(order)])
    return np.vstack([signs, -signs])


def fitting_step(slots: Slots, locations: np.ndarray, sums: Sums, point: Point, tolerance: float) -> list[Point]:
    """What follows a point: itself one Newton step further, or the grid around it once its settings are the best.

    A point of the grid whose coefficients have converged comes back with their covariance.
    """
    parts, ranks, fixed = structures(slots, locations)

    def penalty(settings: np.ndarray) -> np.ndarray:
        return fixed + sum(math.exp(t) * part for t, part in zip(settings, parts))

    beta, settings = point.beta, point.settings
    scaled = [math.exp(t) * part for t, part in zip(settings, parts)]
    prior = penalty(settings)
    covariance = np.linalg.inv(sums.gram + prior)
    step = covariance @ (sums.score - prior @ beta)
    distance = np.abs(step).max()
    rates = np.array([-math.log(t.chance) / t.bound for t in slots.experiment.terms] + [slots.experiment.dispersion_rate])
    priors = _log_priors(settings, rates)
    # The marginal posterior of the settings, with the coefficients integrated out.
    value = (sums.likelihood[0] - beta @ prior @ beta / 2 + ranks @ settings[:-1] / 2
             + np.linalg.slogdet(covariance)[1] / 2 + priors[0].sum())

    def moved(new: np.ndarray) -> np.ndarray:
        """Coefficients at other settings, as far as these sums can tell."""
        change = new[-1] - settings[-1]
        target = np.linalg.solve(sums.gram + penalty(new), sums.gram @ beta + sums.score + sums.score_1 * change)
        way = target - beta
        return beta + way * min(1.0, 2.0 / max(np.abs(way).max(), 1e-300))

    if point.log_weight is not None:
        done = distance < tolerance
        return [Point(moved(settings), settings, value=value, log_weight=point.log_weight,
                      covariance=covariance if done else None)]
    if distance > 0.3:
        # Far from their best values the coefficients say little about the settings.
        return [Point(moved(settings), settings, point.reach, point.value)]

    products = [covariance @ part for part in scaled] + [covariance @ sums.gram_1]
    pulls = [-part @ beta for part in scaled] + [sums.score_1]
    traces = np.array([np.trace(p) for p in products])
    squares = -np.array([beta @ p for p in pulls[:-1]])
    slope = np.append((ranks - traces[:-1] - squares) / 2, sums.likelihood[1] - traces[-1] / 2) + priors[1]
    curvature = np.array([[(a * b.T).sum() / 2 + p @ covariance @ q for b, q in zip(products, pulls)]
                          for a, p in zip(products, pulls)])
    own = np.append(-(traces[:-1] + squares) / 2, sums.likelihood[2] - (covariance * sums.gram_2).sum() / 2)
    steepness, axes = np.linalg.eigh(-(curvature + np.diag(own + priors[2])))
    change = axes @ ((axes.T @ slope) / np.maximum(np.abs(steepness), 0.05))
    if np.abs(change).max() < 10 * tolerance:
        return _grid(settings, axes / np.sqrt(np.maximum(steepness, 0.1)), moved)
    reach = min(point.reach * 1.5, 2.5) if value >= point.value else point.reach / 3
    further = settings + change * min(1.0, reach / np.abs(change).max())
    return [Point(moved(further), further, reach, value)]


def _grid(best: np.ndarray, axes: np.ndarray, moved) -> list[Point]:
    """The best settings and points at 1.1 standard deviations along every axis.

    Weighted by the posterior times ``exp(log_weight)``, the points give a normal
    posterior its total and its variance.
    """
    share = 1 / 1.1 ** 2
    signs = design(len(best))
    outer = math.log(share / len(signs)) + 1.1 ** 2 * len(best) / 2
    points = [(best, math.log(1 - share))] + [(best + axes @ (1.1 * z), outer) for z in signs]
    return [Point(moved(settings), settings, log_weight=weight) for settings, weight in points]


# ------------------------------------------------------------------ scores

_LGAMMA = np.vectorize(math.lgamma, otypes=[float])
_ERF = np.vectorize(math.erf, otypes=[float])
GH_NODES, GH_WEIGHTS = np.polynomial.hermite_e.hermegauss(15)
GH_WEIGHTS = GH_WEIGHTS / GH_WEIGHTS.sum()


def mixture_quantile(chance: float, weights: np.ndarray, means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """A quantile of each row's mixture of normal distributions, by bisection."""
    spread = np.sqrt(np.maximum(variances, 1e-300))
    low, high = (means - 9 * spread).min(1), (means + 9 * spread).max(1)
    for _ in range(50):
        middle = (low + high) / 2
        below = (weights * (1 + _ERF((middle[:, None] - means) / (spread * math.sqrt(2)))) / 2).sum(1) < chance
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def nb_loglik(y: np.ndarray, mu: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Per-row negative-binomial log-likelihood."""
    return (_LGAMMA(y + size) - _LGAMMA(size) - _LGAMMA(y + 1.0)
            + size * np.log(size / (size + mu)) + y * np.log(mu / (size + mu)))


def criteria_terms(y: np.ndarray, weights: np.ndarray, eta: np.ndarray, var: np.ndarray, size: np.ndarray) -> dict:
    """Per-row pieces of DIC, WAIC and CPO under the posterior of the linear
    predictor and the size, a mixture with one column per component; each normal
    component is integrated by Gauss-Hermite quadrature."""
    rows = len(y)
    mu = np.exp(np.clip(eta[..., None] + np.sqrt(np.maximum(var, 0.0))[..., None] * GH_NODES, -30, 30))
    ll = nb_loglik(y[:, None, None], mu, size[..., None]).reshape(rows, -1)
    share = (weights[..., None] * GH_WEIGHTS).reshape(rows, -1)
    mean_ll = (ll * share).sum(1)
    top, low = ll.max(axis=1), ll.min(axis=1)
    mean_eta, mean_size = (weights * eta).sum(1), np.exp((weights * np.log(size)).sum(1))
    return {"mean_ll": mean_ll,
            "log_lik_mean": top + np.log((np.exp(ll - top[:, None]) * share).sum(1)),
            "var_ll": ((ll - mean_ll[:, None]) ** 2 * share).sum(1),
            "log_cpo": low - np.log((np.exp(low[:, None] - ll) * share).sum(1)),
            "ll_at_mean": nb_loglik(y, np.exp(np.clip(mean_eta, -30, 30)), mean_size)}
