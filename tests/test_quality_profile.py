import numpy as np
from pyspark.sql import functions as F

from reelhouse.operators import profile, quality
from reelhouse.operators.ranking import exact_quantiles


def _suite_rows(spark, values, rule_ids, col="id"):
    df = spark.createDataFrame([(v,) for v in values], f"{col} string")
    suite = [r for r in quality.DEFAULT_SUITE if r.rule_id in rule_ids]
    return {r.rule_id: r for r in quality.evaluate(df, suite).collect()}


def test_unique_counts_every_occurrence(spark):
    r = _suite_rows(spark, ["1", "1", "2", None], {3})[3]
    assert (r.element_count, r.missing_count, r.unexpected_count, r.success) == (4, 1, 2, False)


def test_mostly_tolerance(spark):
    ok = _suite_rows(spark, ["5"] * 99 + ["11"], {9}, "vote_average")[9]
    bad = _suite_rows(spark, ["5"] * 98 + ["11", "12"], {9}, "vote_average")[9]
    assert ok.success and not bad.success
    empty = _suite_rows(spark, [None, None], {10}, "vote_count")[10]
    assert empty.success and empty.unexpected_percent is None


def test_regex_no_trim(spark):
    r = _suite_rows(spark, ["en", "EN", "eng", None], {15}, "original_language")[15]
    assert r.unexpected_count == 2 and r.missing_count == 1


def test_absent_columns(spark):
    df = spark.createDataFrame([("a",)], "title string")
    got = {r.rule_id: r for r in quality.evaluate(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert not got[1].success and not got[2].success and got[2].element_count is None
    assert got[4].success


def test_quantiles_and_skew(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]], "v double")
    r = profile.numeric_profile(df, ["v"]).first()
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert abs(r.std - 4.0825) < 1e-4
    s = profile.skew_profile(df, ["v"]).first().skew
    assert abs(s - 1.7636) < 1e-4
    const = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "v double")
    assert profile.skew_profile(const, ["v"]).first().skew == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    assert profile.skew_profile(two, ["v"]).first().skew is None


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = {"a": rng.normal(size=997), "b": rng.integers(0, 5, size=64).astype(float), "c": np.array([3.0])}
    rows = [(k, float(x)) for k, xs in vals.items() for x in xs] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, "g", "v", (0.1, 0.5, 0.9)).collect()}
    for k, xs in vals.items():
        want = np.quantile(xs, [0.1, 0.5, 0.9])
        assert np.allclose([got[k].q_0, got[k].q_1, got[k].q_2], want)
        assert got[k]["count"] == len(xs)
    assert got["d"]["count"] == 0 and got["d"].q_0 is None


def test_categorical_limits(spark):
    rows = [(str(i % 5), "x" * 50, str(i % 6)) for i in range(100)]
    df = spark.createDataFrame(rows, "five string, long50 string, six string")
    got = {r.column_name for r in profile.categorical_columns(df, ["five", "long50", "six"]).collect()}
    assert got == {"five", "long50"}


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "c", None]], "c string")
    got = [(r.rank, r.value, r["count"]) for r in profile.top_values(df, ["c"], 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def _gate_input(spark):
    rows = spark.createDataFrame([("a", 1, "1", "None"), ("a", 2, "2", "x")], "batch_id string, line_no long, id string, title string")
    files = spark.createDataFrame([("a", ["id", "title"]), ("empty", ["id", "title"])], "batch_id string, header array<string>")
    return rows, files


def test_gate_reports_files_without_rows_and_keeps_rows_as_they_are(spark):
    rows, files = _gate_input(spark)
    kept, report = quality.quality_gate(rows, files, [r for r in quality.DEFAULT_SUITE if r.rule_id <= 5])
    assert kept.collect() == rows.collect()
    got = {r.batch_id: (r.row_count, r.success, r.failed_rules) for r in report.collect()}
    assert got == {"a": (2, False, [5]), "empty": (0, True, [])}


def test_gate_survives_a_suite_that_fails_while_running(spark, monkeypatch):
    rows, files = _gate_input(spark)
    monkeypatch.setattr(quality.Rule, "unexpected", lambda self, c: F.raise_error(F.lit("broken rule")).cast("boolean"))
    kept, report = quality.quality_gate(rows, files)
    assert kept.count() == 2
    assert {(r.batch_id, r.row_count, r.success) for r in report.collect()} == {("a", 2, False), ("empty", 0, False)}


def test_ingest_stores_rows_when_the_suite_fails(spark, monkeypatch):
    from reelhouse.plans.raw import raw_ingest
    from reelhouse.session import scratch_path
    from reelhouse.sources.raw_store import read_raw

    rows, files = _gate_input(spark)
    files = files.withColumn("captured_at", F.lit("2024-01-02 03:04:05").cast("timestamp"))
    monkeypatch.setattr(quality.Rule, "unexpected", lambda self, c: F.raise_error(F.lit("broken rule")).cast("boolean"))
    root = scratch_path(spark, "test-broken-suite")
    raw_ingest(rows, files, f"{root}/raw", f"{root}/quality")
    assert sorted(r.title for r in read_raw(spark, f"{root}/raw").collect()) == ["None", "x"]
    assert [r.success for r in spark.read.parquet(f"{root}/quality").collect()] == [False]
