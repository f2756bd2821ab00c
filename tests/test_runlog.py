import datetime as dt

from reelhouse.operators.runlog import layer_latency, pending_batches


def test_latency_and_pending(spark):
    t = dt.datetime
    # Made-up run log: a copied row, a clock-skewed row and a stopped gold layer.
    runs = [
        (1, "a", "raw", t(2024, 1, 1, 0, 0, 0), t(2024, 1, 1, 0, 0, 10), "succeeded", None),
        (1, "a", "raw", t(2024, 1, 1, 0, 0, 0), t(2024, 1, 1, 0, 0, 10), "succeeded", None),
        (1, "a", "gold", t(2024, 1, 1, 0, 1, 0), t(2024, 1, 1, 0, 1, 20), "succeeded", None),
        (2, "b", "raw", t(2024, 1, 2, 0, 0, 0), t(2024, 1, 2, 0, 0, 30), "succeeded", None),
        (2, "b", "gold", t(2024, 1, 2, 0, 1, 0), None, None, None),
        (3, "c", "raw", t(2024, 1, 3, 0, 0, 5), t(2024, 1, 3, 0, 0, 0), "succeeded", None),
        (4, "c", "raw", t(2024, 1, 4, 0, 0, 0), t(2024, 1, 4, 0, 0, 1), "failed", "boom"),
    ]
    df = spark.createDataFrame(runs, "run_id long, batch_id string, layer string, started_at timestamp, finished_at timestamp, outcome string, message string")
    lat = {r.layer: r for r in layer_latency(df).collect()}
    raw = lat["raw"]
    assert (raw.attempts, raw.succeeded, raw.failed, raw.unfinished, raw.skewed) == (4, 3, 1, 0, 1)
    assert raw.median_seconds == 20.0 and raw.max_seconds == 30.0
    assert lat["gold"].unfinished == 1
    files = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "batch_id string")
    got = {r.batch_id: (r.attempts, r.stopped) for r in pending_batches(files, df).collect()}
    assert got == {"b": (1, True), "c": (2, False), "d": (0, False)}
