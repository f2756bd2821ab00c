import pandas as pd
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.clean import dedup_keep_first, fill_defaults, normalize_nulls
from reelhouse.plans.silver import silver_rows
from reelhouse.sources.tables import FeedTables


def test_dedup_keeps_first_and_groups_nulls(spark):
    rows = [("b1", 1, "1"), ("b1", 2, "1"), ("b1", 3, None), ("b2", 1, None), ("b2", 2, "2"), ("b0", 9, "2"), ("b1", 4, " 1")]
    df = spark.createDataFrame(rows, "batch_id string, line_no long, id string")
    got = sorted(tuple(r) for r in dedup_keep_first(df, ["id"], ["batch_id", "line_no"]).collect())
    assert got == [("b0", 9, "2"), ("b1", 1, "1"), ("b1", 3, None), ("b1", 4, " 1")]
    again = dedup_keep_first(dedup_keep_first(df, ["id"], ["batch_id", "line_no"]), ["id"], ["batch_id", "line_no"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_dedup_matches_brute_force(spark, small):
    got = jobs.dedup_keep_first(spark, small).select("batch_id", "line_no").toPandas()
    raw = FeedTables(spark, small).catalog_rows.select("batch_id", "line_no", "id").toPandas()
    raw["k"] = raw["id"].fillna("<null id>")
    want = raw.sort_values(["batch_id", "line_no"]).drop_duplicates("k")[["batch_id", "line_no"]]
    assert set(map(tuple, got.values)) == set(map(tuple, want.values))


def test_normalize_nulls_idempotent(spark, small):
    once = jobs.normalize_nulls(spark, small)
    twice = normalize_nulls(once)
    assert once.exceptAll(twice).count() == 0


def test_fill_defaults_profit_stays(spark):
    df = spark.createDataFrame(
        [(1, None, 100.0, None)], "movie_id long, title string, revenue double, budget double"
    ).select(
        "movie_id", "title", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("budget").cast("decimal(20,2)").alias("budget"),
    )
    from reelhouse.operators.clean import derive_profit

    staged = derive_profit(df).withColumn("vote_average", F.lit(None).cast("double")).withColumn(
        "vote_count", F.lit(None).cast("long")).withColumn("popularity", F.lit(None).cast("double"))
    r = fill_defaults(staged).first()
    assert r.title == "Unknown Title" and float(r.profit) == 0.0 and float(r.revenue) == 100.0


def test_silver_matches_pandas(spark, small):
    t = FeedTables(spark, small)
    silver = silver_rows(t.catalog_rows, t.snapshot_files).select("ingest_date", "batch_id", "line_no").toPandas()
    raw = t.catalog_rows.select("batch_id", "line_no", "id").toPandas()
    files = t.snapshot_files.select("batch_id", "captured_at").toPandas()
    files["day"] = pd.to_datetime(files["captured_at"], utc=True).dt.date
    m = raw.merge(files[["batch_id", "day"]], on="batch_id")
    m["k"] = m["id"].fillna("<null id>")
    want = m.sort_values(["batch_id", "line_no"]).drop_duplicates(["day", "k"])
    assert set(zip(silver.batch_id, silver.line_no)) == set(zip(want.batch_id, want.line_no))


def test_raw_store_round_trip_and_resend(spark, data_dir):
    from reelhouse.plans.raw import raw_rows

    folder = f"{data_dir}/odd"
    t = FeedTables(spark, folder)
    stored = jobs.raw_snapshot_sink(spark, folder)
    expected = raw_rows(t.catalog_rows, t.snapshot_files)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
