"""The negative-binomial additive model: statistics, coverage of known means, best settings."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from vectorwatch.experiments import SHORT, parse_experiment, read_experiment
from vectorwatch.operators import negbin as nb
from vectorwatch.plans import features, forecasts, jobs
from vectorwatch.plans import model as M


def test_summed_statistics_are_the_likelihood_and_its_derivatives(spark):
    slots, beta = [[0, 1, 3], [0, 2], [0, 1, 3]], np.array([0.3, -0.2, 0.5, 0.1])
    y, offset = np.array([0, 7, 40]), np.array([0.1, 0.0, 1.2])
    x = np.array([[float(k in s) for k in range(4)] for s in slots])
    rows = spark.createDataFrame([("a", float(c), float(o), s) for c, o, s in zip(y, offset, slots)],
                                 "series string, y double, offset double, slots array<int>")
    state = spark.createDataFrame([("a", 4, beta.tolist(), [0.0, 0.9])],
                                  "series string, point int, beta array<double>, settings array<double>")
    sums = M._matrices(M.summed_statistics(rows, state).toPandas(), 4)

    def at(log_size):
        size = np.exp(log_size)
        mu = np.exp(offset + x @ beta)
        likelihood = (nb.nb_loglik(y, mu, size) + nb._LGAMMA(y + 1.0)).sum()
        return [x.T @ ((mu * size / (mu + size))[:, None] * x), x.T @ (size * (y - mu) / (mu + size)), likelihood]

    step = 1e-3
    below, here, above = (at(0.9 + change) for change in (-step, 0, step))
    slope = [(b - a) / (2 * step) for a, b in zip(below, above)]
    bend = [(a - 2 * h + b) / step ** 2 for a, h, b in zip(below, here, above)]
    for got, expected in zip((sums.gram, sums.gram_1, sums.gram_2, sums.score, sums.score_1, *sums.likelihood),
                             (here[0], slope[0], bend[0], here[1], slope[1], here[2], slope[2], bend[2])):
        assert got == pytest.approx(expected, abs=1e-4)


def test_the_cells_of_rows_dealt_out_by_series_are_not_shuffled(spark):
    rows = spark.createDataFrame([("a", 1.0, 0.0, [0, 1])], "series string, y double, offset double, slots array<int>")
    state = spark.createDataFrame([("a", 1, [0.1, 0.2], [0.0, 0.9])],
                                  "series string, point int, beta array<double>, settings array<double>")
    plan = M.summed_statistics(rows.repartition(2, "series"), state)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]


OWN = """name = "own"
train = ["2015-01-01", "2020-01-01"]
test = ["2020-01-01", "2021-01-01"]
intercept_precision = 0.1
dispersion_rate = 7.0
[prior]
bound = 1.0
chance = 0.05
[terms.wave]
model = "rw2"
bins = 8
scaled = true
[terms.eweek]
model = "cyclic_rw2"
levels = 53
prior = {bound = 0.2, chance = 0.01}
"""


def test_bounds_hold_the_true_mean_of_simulated_series(spark):
    # Without a yearly term, which the experiment's text leaves out.
    rng = np.random.default_rng(11)
    weeks = pd.DataFrame({"year": np.repeat(np.arange(2015, 2021), 52), "eweek": np.tile(np.arange(1, 53), 6)})
    parts = []
    for number in range(12):
        wave = rng.uniform(-1, 1, len(weeks))
        mu = np.exp(rng.uniform(1, 4) + 0.5 * np.sin(2 * np.pi * weeks["eweek"] / 52) + 0.4 * wave ** 2)
        size = rng.choice([5, 20, 80])
        cases = rng.negative_binomial(size, size / (size + mu)).astype(float)
        parts.append(weeks.assign(series=f"s{number}", truth=mu, wave=wave, population=100000,
                                  cases=np.where(weeks["year"] == 2020, np.nan, cases)))
    table = spark.createDataFrame(pd.concat(parts)).selectExpr(
        "series", "CAST(year AS int)", "CAST(eweek AS int)", "truth", "nullif(cases, double('nan')) AS cases",
        "population", "wave")
    experiment = parse_experiment(OWN)
    fitted = M.fit(table, experiment)
    assert set(fitted.slots.terms) == {"wave", "eweek"}
    out = fitted.weeks.toPandas()
    assert len(out) == 12 * len(weeks)
    assert (out["lower"] <= out["mean"]).all() and (out["mean"] <= out["upper"]).all()
    assert 0.9 <= out["truth"].between(out["lower"], out["upper"]).mean() <= 0.99


@pytest.fixture(scope="module")
def masked(spark, sf001):
    return jobs._masked(spark, sf001).checkpoint()


@pytest.fixture(scope="module")
def usual(masked):
    return M.fit_national(masked)


def test_no_nearby_settings_are_likelier(masked, usual):
    """The grid's centre has the highest marginal posterior, and fitting for longer changes no forecast."""
    longer = M.fit_national(masked, tolerance=3e-4).weeks.toPandas().set_index("date")["mean"]
    weeks = usual.weeks.toPandas().set_index("date")
    assert len(weeks) == masked.count() and weeks["cases"].isna().any()
    assert np.allclose(weeks["mean"], longer[weeks.index], rtol=0.01)

    slots = usual.slots
    state = usual.state.toPandas().sort_values("point")
    assert state["value"].idxmax() == state.index[0] and len(state) == 17
    assert state["weight"].sum() == pytest.approx(1)
    # The marginal posterior by its definition, with the coefficients fitted anew.
    rows = usual.rows.filter("y IS NOT NULL").toPandas()
    x = np.array([[float(k in s) for k in range(slots.count)] for s in map(set, rows["slots"])])
    y, offset = rows["y"].to_numpy(), rows["offset"].to_numpy()
    parts, ranks, fixed = nb.structures(slots, np.array(state["locations"].iloc[0], float))
    rates = np.append(np.full(len(parts), -np.log(0.01) / 0.5), 7.0)

    def posterior(settings):
        beta, size = np.array(state["beta"].iloc[0]), np.exp(settings[-1])
        prior = fixed + sum(np.exp(t) * part for t, part in zip(settings, parts))
        for _ in range(20):
            mu = np.exp(offset + x @ beta)
            curve = x.T @ ((mu * size / (mu + size))[:, None] * x) + prior
            beta = beta + np.linalg.solve(curve, x.T @ (size * (y - mu) / (mu + size)) - prior @ beta)
        return (nb.nb_loglik(y, mu, size).sum() - beta @ prior @ beta / 2 + ranks @ settings[:-1] / 2
                - np.linalg.slogdet(curve)[1] / 2 + (np.log(rates / 2) - settings / 2 - rates * np.exp(-settings / 2)).sum())

    best = np.array(state["settings"].iloc[0])
    highest = posterior(best)
    for change in np.vstack([np.eye(len(best)), -np.eye(len(best))]) * 0.3:
        assert posterior(best + change) < highest + 0.01

    effects = M.term_effects(usual).toPandas()
    assert (effects["lower"] <= effects["effect"]).all() and (effects["effect"] <= effects["upper"]).all()
    sums = effects.groupby("term")["effect"].sum()
    assert set(sums.index) == {"intercept", *slots.terms} and (sums.drop(["intercept", "year"]).abs() < 0.01).all()
    table = M.coefficient_table(usual).toPandas()
    assert table["effect"].notna().all() and "size" in set(table["term"])
    criteria = M.model_criteria(usual).toPandas()
    assert criteria["value"].notna().all()
    assert criteria[criteria["criterion"] == "cpo"]["value"].between(0, 1).all()
    with pytest.raises(RuntimeError):
        M.fit_national(masked, max_steps=2)


def test_a_week_has_the_variance_of_its_coefficients_sum(usual):
    n = usual.slots.count
    week = usual.weeks.filter("posterior IS NOT NULL").first()
    own = usual.rows.filter(f"year = {week['year']} AND eweek = {week['eweek']}").first()["slots"]
    stored = {r["point"]: r["covariance"] for r in usual.state.select("point", "covariance").collect()}
    for part in week["posterior"]:
        # Half of a symmetric matrix is enough.
        half = np.zeros((n, n))
        half[np.triu_indices(n)] = stored[part["point"]]
        whole = half + np.triu(half, 1).T
        assert part["var"] == pytest.approx(whole[np.ix_(own, own)].sum(), rel=1e-6)


def test_cases_are_read_once_for_a_training_set(spark, sf001):
    assert not [f for f in jobs.national_set(spark, sf001).inputFiles() if "case_records" in f]


def test_setting_search_and_next_weeks(spark, sf001, masked, usual):
    grid = features.feature_grid(jobs.read_table(spark, sf001, "temp_obs"), jobs.read_table(spark, sf001, "rain_obs"),
                                 jobs.sst_index(spark, sf001), SHORT.train[0], SHORT.test[1], (12,), (0, 4))
    found = forecasts.setting_search(masked, grid, (12,), (0, 4)).toPandas()
    assert len(found) == 12 and (found["mae"] <= found["rmse"]).all() and found["waic"].notna().all()
    assert set(found.loc[found["window"].isna(), "term"]) == {t.name for t in SHORT.terms}
    # Candidates with the configured window and lag are the model itself.
    configured = {"max_t_scale_12_wk_avg_0": 0, "nino34_12_wk_avg_4": 4, "days_no_rain_12_wk_total_0": 0}
    base = M.accuracy_by_horizon(usual.weeks, SHORT).orderBy("horizon").toPandas().iloc[-1]
    same = found[found["lag"] == found["term"].map(configured)]
    assert len(same) == 3
    for name in ("mae", "rmse"):
        assert same[name].to_numpy() == pytest.approx(base[name], rel=0.01)

    training = jobs.national_set(spark, sf001).checkpoint()
    ahead = forecasts.next_weeks(training, 2).orderBy("horizon").toPandas()
    last = training.agg({"date": "max"}).first()[0]
    assert [(d - last).days for d in ahead["date"]] == [7, 14]
    assert (ahead["mean"] > 0).all() and (ahead["lower"] <= ahead["mean"]).all() and (ahead["mean"] <= ahead["upper"]).all()


def test_accuracy_by_horizon(spark):
    weeks = spark.sql("""SELECT date'2023-01-02' AS date, CAST(NULL AS bigint) AS cases, 10L AS cases_actual,
                                13D AS mean, 9D AS lower, 15D AS upper
                         UNION ALL SELECT date'2023-01-09', NULL, 20L, 15D, 12D, 18D
                         UNION ALL SELECT date'2022-12-19', 5L, 5L, 5D, 4D, 6D""")
    got = M.accuracy_by_horizon(weeks, SHORT).orderBy("horizon").toPandas()
    assert got["horizon"].tolist() == [2, 3]
    assert got["error"].tolist() == [3, -5] and got["mae"].tolist() == [3, 4]
    assert got["coverage"].tolist() == [1, 0.5]
    assert got["rmse"].tolist() == pytest.approx([3, 17 ** 0.5])


def test_experiment_files(tmp_path):
    path = tmp_path / "own.toml"
    path.write_text(OWN)
    own = read_experiment(str(path))
    assert own.bins == {"wave": 8} and own.test == ("2020-01-01", "2021-01-01")
    assert [(t.bound, t.chance) for t in own.terms] == [(1.0, 0.05), (0.2, 0.01)]
    assert nb.Slots(own, {}).count == 1 + 8 + 53
    assert [t.name for t in SHORT.terms] == [*SHORT.bins, "year", "eweek"]
