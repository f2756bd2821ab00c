import math
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators import audit, profile
from reelhouse.plans import pipeline
from reelhouse.plans.gold import default_run_ts
from reelhouse.plans.pipeline import PriorTables, Warehouse
from reelhouse.plans.raw import raw_ingest
from reelhouse.plans.silver import silver_rows
from reelhouse.schema import MOVIE_ATTRIBUTES
from reelhouse.session import scratch_path
from reelhouse.sources.silver_store import read_silver
from reelhouse.sources.tables import FeedTables


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, Decimal):
        return float(v)
    return v


def _simulate(spark, folder):
    """Replay files one by one in plain Python: the loader's upsert rules, step by step."""
    t = FeedTables(spark, folder)
    run_ts = spark.range(1).select(default_run_ts(t.snapshot_files).alias("ts")).first().ts
    table = {}
    for r in t.warehouse_movies.collect():
        table[r.movie_id] = ({c: _norm(r[c]) for c in MOVIE_ATTRIBUTES}, r.updated_at)
    days = pipeline.file_days(t.snapshot_files)
    for batch, day in days:
        rows = silver_rows(t.catalog_rows, t.snapshot_files, day=day, upto_batch=batch)
        firsts = {}
        for r in sorted(rows.where(F.col("id").isNotNull()).collect(), key=lambda r: (r.batch_id, r.line_no)):
            firsts.setdefault(r.id, r)
        for mid, r in firsts.items():
            rev, bud = _norm(r.revenue), _norm(r.budget)
            attrs = {
                "title": r.title if r.title is not None else "Unknown Title",
                "release_date": r.release_date,
                "revenue": rev if rev is not None else 0.0,
                "budget": bud if bud is not None else 0.0,
                "profit": round(rev - bud, 2) if rev is not None and bud is not None else 0.0,
                "vote_average": _norm(r.vote_average) if _norm(r.vote_average) is not None else 0.0,
                "vote_count": r.vote_count if r.vote_count is not None else 0,
                "popularity": _norm(r.popularity) if _norm(r.popularity) is not None else 0.0,
            }
            old = table.get(mid)
            if old is None or old[0] != attrs:
                table[mid] = (attrs, run_ts)
            else:
                table[mid] = (attrs, old[1])
    return table


def test_history_load_matches_stepwise_simulation(spark, small):
    want = _simulate(spark, small)
    got = {r.movie_id: ({c: _norm(r[c]) for c in MOVIE_ATTRIBUTES}, r.updated_at) for r in jobs.catalog_history_load(spark, small).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k


def test_failed_load_keeps_previous_version(spark, small, monkeypatch):
    t = FeedTables(spark, small)
    wh = Warehouse(spark, scratch_path(spark, "test-atomic"))
    prior = PriorTables(movies=t.warehouse_movies, languages=t.warehouse_languages, genres=t.warehouse_genres)
    ts = default_run_ts(t.snapshot_files)
    raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    days = pipeline.file_days(t.snapshot_files)
    first, day = days[0]
    silver = pipeline.silver_refresh(wh, day, first, with_profile=False)
    before = pipeline.gold_load(wh, silver, prior, ts, tag=first).collect()
    version = wh.gold.current_version()

    def broken(report):
        raise ValueError("audit failed on purpose")

    monkeypatch.setattr(audit, "assert_clean", broken)
    second, day2 = days[1]
    silver2 = pipeline.silver_refresh(wh, day2, second, with_profile=False)
    with pytest.raises(ValueError):
        pipeline.gold_load(wh, silver2, prior, ts, tag=second)
    assert wh.gold.current_version() == version
    assert sorted(wh.gold.read("dim_movies").collect()) == sorted(before)
    assert not wh.gold.tag(second)


def test_missing_raw_partition_fails_clearly(spark):
    wh = Warehouse(spark, scratch_path(spark, "test-empty"))
    with pytest.raises(FileNotFoundError):
        pipeline.silver_refresh(wh)


def test_replay_skips_finished_steps(spark, small):
    t = FeedTables(spark, small)
    wh = Warehouse(spark, scratch_path(spark, "test-replay"))
    prior = PriorTables(movies=t.warehouse_movies, languages=t.warehouse_languages, genres=t.warehouse_genres)
    ts = default_run_ts(t.snapshot_files)
    raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    batches = [b for b, _ in pipeline.file_days(t.snapshot_files)]
    pipeline.replay(wh, t.snapshot_files, batches[:1], prior, ts, with_profile=False)
    first = wh.gold.current_version()
    out = pipeline.replay(wh, t.snapshot_files, batches, prior, ts, with_profile=False)
    assert wh.gold.current_version() == first + len(batches) - 1
    again = pipeline.replay(wh, t.snapshot_files, batches, prior, ts, with_profile=False)
    assert wh.gold.current_version() == first + len(batches) - 1
    assert out.exceptAll(again).count() == 0
    log = pipeline.RunLog(spark, wh.run_log).read()
    assert log.where("layer = 'gold' AND outcome = 'succeeded'").count() == len(batches)


def test_files_replayed_together_load_like_one_by_one(spark, small):
    t = FeedTables(spark, small)
    prior = PriorTables(movies=t.warehouse_movies, languages=t.warehouse_languages, genres=t.warehouse_genres)
    ts = default_run_ts(t.snapshot_files)
    days = pipeline.file_days(t.snapshot_files)
    single, together = (Warehouse(spark, scratch_path(spark, f"test-{name}")) for name in ("single", "together"))
    for wh in (single, together):
        raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    for batch, day in days:
        pipeline.gold_load(single, pipeline.silver_refresh(single, day, batch, with_profile=False), prior, ts, tag=batch)
    pipeline.replay(together, t.snapshot_files, [b for b, _ in days], prior, ts)
    assert together.gold.tags() == single.gold.tags() == {b for b, _ in days}
    assert len(list(Path(together.root, "gold", "versions").iterdir())) == 1 < len(days)
    for name in pipeline.GOLD_TABLES:
        assert sorted(together.gold.read(name).collect(), key=str) == sorted(single.gold.read(name).collect(), key=str), name
    for day in {d for _, d in days}:
        silver = read_silver(spark, together.silver).where(F.col("ingest_date") == F.lit(day))
        want = profile.null_profile(silver, ["title", "status"]).select("column_name", "null_count").collect()
        got = spark.read.parquet(f"{together.profile}/profile_nulls/ingest_date={day}").where("column_name in ('title', 'status')")
        assert sorted(got.select("column_name", "null_count").collect()) == sorted(want)


def test_raw_ingest_rerun_replaces_batches(spark, small):
    from reelhouse.sources.raw_store import read_raw

    t = FeedTables(spark, small)
    wh = Warehouse(spark, scratch_path(spark, "test-raw-rerun"))
    raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    once = read_raw(spark, wh.raw).collect()
    raw_ingest(t.catalog_rows, t.snapshot_files, wh.raw, wh.quality)
    twice = read_raw(spark, wh.raw).collect()
    assert len(once) == t.catalog_rows.count()
    assert sorted(once, key=lambda r: (r.batch_id, r.line_no)) == sorted(twice, key=lambda r: (r.batch_id, r.line_no))
    results = spark.read.parquet(wh.quality)
    assert results.select("batch_id").distinct().count() == t.snapshot_files.count()


def test_file_missing_a_column_reports_absence(spark):
    from reelhouse.operators import quality

    # Made-up files: "b" has no status or title column in its header.
    rows = spark.createDataFrame(
        [("a", 1, "1", "x", "Released"), ("b", 1, "2", None, None)],
        "batch_id string, line_no long, id string, title string, status string",
    )
    files = spark.createDataFrame(
        [("a", ["id", "title", "status"]), ("b", ["id"])], "batch_id string, header array<string>"
    )
    got = {(r.batch_id, r.rule_id): r for r in quality.per_file_results(rows, files).collect()}
    assert got[("a", 16)].success and got[("a", 4)].success
    assert ("b", 16) not in got
    assert not got[("b", 4)].success and not got[("b", 5)].success and got[("b", 5)].element_count is None
    assert got[("b", 1)].success and got[("b", 2)].success


def test_load_writes_only_what_it_adds(spark, small):
    t = FeedTables(spark, small)
    wh = Warehouse(spark, scratch_path(spark, "test-additions"))
    prior = PriorTables(movies=t.warehouse_movies, languages=t.warehouse_languages, genres=t.warehouse_genres)
    silver = silver_rows(t.catalog_rows, t.snapshot_files, day=pipeline.file_days(t.snapshot_files)[0][1])
    ts = default_run_ts(t.snapshot_files)
    first = pipeline.gold_load(wh, silver, prior, ts, tag="one")
    again = pipeline.gold_load(wh, silver, prior, ts, tag="two")
    assert wh.gold.current_version() == 1
    for name in pipeline.GOLD_TABLES[1:]:
        assert spark.read.parquet(wh.gold.table_path(0, name)).count() > 0
        assert spark.read.parquet(wh.gold.table_path(1, name)).count() == 0, name
    assert first.exceptAll(again).count() == 0 and first.count() == again.count()


def test_additions_are_checked_against_published_tables(spark, small):
    """Rows that a faulty load would add are found beside clean tables, and nothing is published."""
    t = FeedTables(spark, small)
    wh = Warehouse(spark, scratch_path(spark, "test-faults"))
    prior = PriorTables(movies=t.warehouse_movies, languages=t.warehouse_languages, genres=t.warehouse_genres)
    silver = silver_rows(t.catalog_rows, t.snapshot_files, day=pipeline.file_days(t.snapshot_files)[0][1])
    pipeline.gold_load(wh, silver, prior, default_run_ts(t.snapshot_files), tag="one")
    current = {name: wh.gold.read(name) for name in pipeline.GOLD_TABLES}
    clean = {name: rows if name == "dim_movies" else rows.limit(0) for name, rows in current.items()}
    pipeline.check_additions(current)(clean)
    old = current["dim_genre"].first()
    movie = current["dim_movies"].first()["movie_id"]
    genre = "genre_id long, genre_name string"
    link = "movie_id long, genre_id long"
    faults = {
        "dim_genre.duplicate_key=1": {"dim_genre": spark.createDataFrame([(old["genre_id"], "Made up")], genre)},
        "dim_genre.duplicate_name=1": {"dim_genre": spark.createDataFrame([(10**6, old["genre_name"])], genre)},
        "dim_genre.null_key=1": {"dim_genre": spark.createDataFrame([(None, "Made up")], genre)},
        "bridge_movie_genre.orphan_movie=1": {"bridge_movie_genre": spark.createDataFrame([(-1, old["genre_id"])], link)},
        "bridge_movie_genre.orphan_member=1": {"bridge_movie_genre": spark.createDataFrame([(movie, 10**6), (movie, old["genre_id"])], link)},
    }
    for message, added in faults.items():
        with pytest.raises(ValueError, match=message):
            wh.gold.publish(clean | added, "faulty", pipeline.check_additions(current))
    new = {"dim_genre": spark.createDataFrame([(10**6, "Made up")], genre), "bridge_movie_genre": spark.createDataFrame([(movie, 10**6)], link)}
    pipeline.check_additions(current)(clean | new)
    assert wh.gold.current_version() == 0


def test_run_log_shows_a_stopped_layer(spark):
    runlog = pipeline.RunLog(spark, scratch_path(spark, "test-run-log"))
    assert runlog.next_run_id() == 1
    pipeline.run_layer(runlog, 1, ["a", "b"], "raw", lambda: None)

    def stopped():
        raise KeyboardInterrupt  # as when the worker is stopped from outside

    with pytest.raises(KeyboardInterrupt):
        pipeline.run_layer(runlog, 1, ["a"], "silver", stopped)
    got = {(r.batch_id, r.layer): (r.outcome, r.finished_at is None) for r in runlog.read().collect()}
    assert got == {("a", "raw"): ("succeeded", False), ("b", "raw"): ("succeeded", False), ("a", "silver"): (None, True)}
    assert runlog.next_run_id() == 2


def test_large_batch_is_stored_in_several_files(spark):
    from reelhouse.sources import raw_store

    root = scratch_path(spark, "test-split")
    columns = [F.lit(None).cast("string").alias(c) for c in raw_store.RAW_COLUMNS[3:]]
    rows = spark.range(50_000).select(
        F.lit("2024-01-02").cast("date").alias("ingest_date"), F.lit("b1").alias("batch_id"), F.col("id").alias("line_no"), *columns
    ).withColumn("title", F.concat(F.lit("line\n"), F.sha2(F.col("line_no").cast("string"), 512)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        raw_store.write_raw(rows, root)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = raw_store.read_raw(spark, root)
    assert len(stored.inputFiles()) > 1
    assert stored.count() == 50_000 and stored.exceptAll(rows.select(*stored.columns)).count() == 0
    assert [str(d) for d in raw_store.stored_days(spark, root)] == ["2024-01-02"]
    assert raw_store.stored_days(spark, root + "-missing") == []
