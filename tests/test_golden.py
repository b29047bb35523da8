"""Hand-derived cases for the week keys, repairs, features and the strain rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vectorwatch.functions import parsing as P
from vectorwatch.functions.weeks import iso_week, iso_week_monday, iso_year, week_monday
from vectorwatch.operators import serotypes as sero
from vectorwatch.plans import features as feat
from vectorwatch.plans import training as T
from vectorwatch.sources.sst_text import parse_index_lines

D = dt.date.fromisoformat


def test_iso_week_keys(spark):
    rows = [("2020-01-01", 2020, 1, "2019-12-30"), ("2021-01-03", 2020, 53, "2020-12-28"),
            ("2023-01-01", 2022, 52, "2022-12-26"), ("2024-12-30", 2025, 1, "2024-12-30")]
    df = spark.createDataFrame([(D(a),) for a, *_ in rows], "date date")
    got = df.select(iso_year("date"), iso_week("date"), week_monday("date"),
                    iso_week_monday(iso_year("date"), iso_week("date"))).collect()
    for (_, y, w, mon), r in zip(rows, got):
        assert (r[0], r[1], r[2], r[3]) == (y, w, D(mon), D(mon))


@pytest.mark.parametrize("name,text,expected,rule", [
    ("Weekly Rain 20230109-20230115.csv", "10/1/2023", "2023-01-10", "day_first"),
    ("Weekly Rain 20230109-20230115.csv", "1/10/2023", "2023-01-10", "month_first"),
    ("Weekly Rain 20230109-20230115.csv", "1/15/2023", "2023-01-15", "month_first"),
    ("Weekly Rain 20230109-20230115.csv", "16/1/2023", None, "none"),
    ("Weekly Rain 20230109-20230115.csv", "2023-01-10", None, "none"),
    ("Weekly Rain 20230101-20230228.csv", "1/2/2023", "2023-02-01", "day_first"),
    ("Weekly Rain.csv", "10/1/2023", None, "none"),
    ("Weekly Rain 20230109-20230115.csv", "31/2/2023", None, "none"),
    ("Weekly Rain 20230109-20230115.csv", None, None, "none"),
])
def test_date_repair(spark, name, text, expected, rule):
    df = spark.createDataFrame([(name, text)], "file_name string, date_text string")
    s, e = P.file_range_start("file_name"), P.file_range_end("file_name")
    r = df.select(P.repaired_date("date_text", s, e), P.repair_rule("date_text", s, e)).first()
    assert r[0] == (D(expected) if expected else None)
    assert r[1] == rule


def test_text_values(spark):
    df = spark.createDataFrame(
        [(" 12.5 ", " s1\t", "1, 3", "0"), ("-", "", None, None), ("na", "S2", "", "100001"),
         ("", None, " 2", "x")],
        "amount string, station string, serotype string, cluster string")
    got = df.select(P.decimal_text("amount"), P.station_id("station"), P.serotype_list("serotype"),
                    P.cluster_number("cluster")).collect()
    assert [tuple(r) for r in got] == [(12.5, "S1", [1, 3], None), (None, None, [], None),
                                        (None, "S2", [], 100001), (None, None, [2], None)]


def test_index_line_parse(spark):
    # Made-up index lines in the published layout, with a fused negative anomaly.
    lines = [(1, "preamble"), (2, "x"), (3, "y"), (4, " 01JAN2000     1.0 1.0"),
             (5, " 02SEP1981     24.5 0.1     26.3 0.4     27.1-0.4     28.5 0.1"),
             (6, " 09SEP1981     24.5 0.1     26.3 0.4     28.0 1.2     28.5 0.1"),
             (7, " 09SEP1981     24.5 0.1     26.3 0.4     28.0 1.2     28.5 0.1"),
             (8, ""), (9, "note: made up")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = sorted(tuple(r) for r in parse_index_lines(df).collect())
    assert got == [(D("1981-09-02"), 27.1, -0.4), (D("1981-09-09"), 28.0, 1.2)]


def _weeks(spark, first_monday, values, col):
    rows = [(first_monday + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"date date, {col} double")


def test_temperature_anomaly_example(spark):
    # Station A reads 29 and 29 and station B 32 in week 1: pooled mean 30.
    rows = [("A", D("2020-01-06"), 29.0), ("A", D("2020-01-07"), 29.0), ("B", D("2020-01-06"), 32.0),
            ("A", D("2020-01-13"), 32.0), ("A", D("2020-01-20"), 34.0), ("A", D("2020-01-27"), 36.0)]
    temp = spark.createDataFrame(rows, "station_id string, date date, dbt_max double")
    weekly = feat.weekly_mean_temperature(temp, "2020-01-01", "2020-02-03").orderBy("eweek")
    assert [r.dbt_max_mean for r in weekly.collect()] == [30.0, 32.0, 34.0, 36.0]
    w2 = feat.temperature_anomaly_feature(temp, "2020-01-01", "2020-02-03", 2, 0).orderBy("eweek")
    assert [r[2] for r in w2.collect()] == [-3.0, -2.0, 0.0, 2.0]
    l1 = feat.temperature_anomaly_feature(temp, "2020-01-01", "2020-02-03", 2, 1).orderBy("eweek")
    assert [r[2] for r in l1.collect()] == [0.0, -3.0, -2.0, 0.0]
    with pytest.raises(ValueError):
        feat.temperature_anomaly_feature(temp, "2020-01-01", "2020-02-03", 0, 0)


def test_nino34_example(spark):
    idx = _weeks(spark, D("2020-01-08"), [0.2, 0.4, -0.6, 1.0], "ssta")
    got = feat.nino34_feature(idx, "2020-01-01", "2021-01-01", 2, 2).orderBy("eweek").collect()
    assert [round(r[2], 9) for r in got] == [0.0, 0.0, 0.2, 0.3]


def test_dry_day_rule_and_year_restart(spark):
    # (0, 0), (0, NULL) and (NULL, NULL) are dry days, (0, 0.2) is wet; a NaN counts as missing.
    rows = []
    for d, vals in [("2021-01-04", (0.0, 0.0)), ("2021-01-05", (0.0, None)),
                    ("2021-01-06", (None, None)), ("2021-01-07", (0.0, 0.2)),
                    ("2021-01-08", (float("nan"), 0.0))]:
        rows += [(f"S{i}", D(d), v) for i, v in enumerate(vals)]
    rain = spark.createDataFrame(rows, "station_id string, date date, rainfall_amt_total double")
    got = feat.weekly_dry_days(rain, "2021-01-01", "2021-02-01").collect()
    assert [(r.year, r.eweek, r.dry_days) for r in got] == [(2021, 1, 4)]


def test_dry_day_window_example(spark):
    # Dry counts 2, 3, 1, 4 for 2020-W52, 2020-W53, 2021-W01 and 2021-W02.
    counts = {D("2020-12-21"): 2, D("2020-12-28"): 3, D("2021-01-04"): 1, D("2021-01-11"): 4}
    rows = [(monday + dt.timedelta(days=i), 0.0 if i < n else 5.0)
            for monday, n in counts.items() for i in range(7)]
    rain = spark.createDataFrame([("S1", d, v) for d, v in rows],
                                 "station_id string, date date, rainfall_amt_total double")

    def run(**kw):
        df = feat.dry_day_feature(rain, "2020-12-01", "2021-02-01", **kw)
        return [r[2] for r in df.orderBy("year", "eweek").collect()]

    assert run(window=2) == [2, 5, 1, 5]
    assert run(window=2, lag=1) == [0, 2, 5, 1]
    assert run(window=12, reset_yearly=False) == [2, 5, 6, 10]


def test_strain_switch_sequence(spark):
    leaders = [("2023-01-02", [1]), ("2023-01-09", [1, 2]), ("2023-01-16", [1, 2]),
               ("2023-01-23", [2]), ("2023-01-30", [2]), ("2023-02-06", [1, 3]),
               ("2023-02-13", [3]), ("2023-02-27", [3])]
    df = spark.createDataFrame([(D(d), x) for d, x in leaders], "date date, leaders array<int>")
    dom = sero.dominant_strain(df).orderBy("date").collect()
    assert [r.dominant for r in dom] == [[1], [1], [1, 2], [2], [2], [1, 3], [3], [3]]
    assert [r.switched for r in dom] == [True, False, True, True, False, True, True, False]
    dss = sero.days_since_switch(sero.dominant_strain(df)).orderBy("date").collect()
    assert [r.days_since_switch for r in dss] == [0, 7, 0, 0, 7, 0, 0, 7]


def test_weekly_strains_and_leaders(spark):
    # Made-up cases: week 1 has strains 1 (twice) and 2 (twice, one case lists it twice);
    # week 2 has only untyped cases.
    rows = [("c1", None, D("2023-01-02"), "1", None, 1), ("c2", None, D("2023-01-03"), "1, 2", None, 1),
            ("c3", None, D("2023-01-04"), "2, 2", None, 2), ("c4", None, D("2023-01-10"), None, None, 3),
            ("c4", None, D("2023-01-10"), None, None, 3), ("c5", None, None, "3", None, 3)]
    records = spark.createDataFrame(
        rows, "case_id string, cluster_id string, onset_date date, serotype string, "
              "residential string, postal bigint")
    weekly = sero.serotype_weekly(sero.case_table(records))
    got = sorted((r.date, r.serotype_strain, r.serotype_count, r.cases_total, r.cases_serotyped)
                 for r in weekly.collect())
    assert got == [(D("2023-01-02"), "D1", 2, 3, 3), (D("2023-01-02"), "D2", 2, 3, 3),
                   (D("2023-01-09"), None, 0, 1, 0)]
    lead = sero.tied_leading_strains(weekly).collect()
    assert [(r.date, r.leaders, r.n_leaders) for r in lead] == [(D("2023-01-02"), [1, 2], 2)]


def test_conflicting_case_ids_are_quarantined(spark):
    # Made-up re-sent case rows: c1 is repeated exactly, c2 differs in residence.
    rows = [("c1", "0", D("2023-01-02"), "1", "HDB", 1), ("c1", "0", D("2023-01-02"), "1", "HDB", 1),
            ("c2", None, D("2023-01-02"), None, "HDB", 2),
            ("c2", None, D("2023-01-02"), None, "LANDED", 2)]
    records = spark.createDataFrame(
        rows, "case_id string, cluster_id string, onset_date date, serotype string, "
              "residential string, postal bigint")
    assert [r.case_id for r in sero.case_table(records).collect()] == ["c1"]
    assert sorted(r.residential for r in sero.conflicting_rows(records, sero.resolve_cases(records)).collect()) == \
        ["HDB", "LANDED"]


def test_label_masking_ranges(spark, sf001):
    from vectorwatch.plans import jobs
    masked = {r.yearmonth: r for r in jobs.label_masking(spark, sf001).collect()}
    assert len(masked) == 209
    assert masked[202251].cases == masked[202251].cases_actual
    assert masked[202252].cases is None and masked[202351].cases is None
    assert masked[202352].cases == masked[202352].cases_actual
    train = [k for k in masked if 202001 <= k < 202252]
    test = [k for k in masked if 202252 <= k < 202352]
    assert (len(train), len(test)) == (156, 52)
    mask_all = T.label_masking(jobs.national_set(spark, sf001), outside="mask")
    assert mask_all.filter(F.col("yearmonth") == 202352).first().cases is None


def test_repeated_header_row_is_dropped(spark):
    from vectorwatch.operators.cleaning import drop_repeated_header
    rows = spark.createDataFrame(
        [("a.csv", 1, "Station", "DATE"), ("a.csv", 2, "S1", "1/1/2023"),
         ("b.csv", 1, "S2", "2/1/2023"), ("b.csv", 2, "x", "date")],
        "file_name string, row_no bigint, station_code string, date_text string")
    kept = drop_repeated_header(rows, ["station_code", "date_text"])
    assert sorted((r.file_name, r.row_no) for r in kept.collect()) == \
        [("a.csv", 2), ("b.csv", 1), ("b.csv", 2)]
