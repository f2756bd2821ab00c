import datetime as dt

from pyspark.sql import functions as F

from reelhouse.plans.pipeline import PriorTables, Warehouse, ingest_days, replay
from reelhouse.schema import CATALOG_COLUMNS
from reelhouse.session import scratch_path
from reelhouse.sources.tables import FeedTables
from reelhouse.streaming.catalog_stream import run_catalog_stream

LINKS = [
    ("bridge_movie_genre", "genre_id", "dim_genre", "genre_id", "genre_name"),
    ("bridge_movie_language", "language_id", "dim_language", "id", "language_code"),
]


def _links(wh):
    """Every bridge link by movie and member text."""
    found = set()
    for bridge, bridge_key, dim, key, name in LINKS:
        pairs = wh.gold.read(bridge).join(wh.gold.read(dim).select(F.col(key).alias(bridge_key), name), bridge_key)
        found |= {(bridge, r[0], r[1]) for r in pairs.select("movie_id", name).collect()}
    return found


def test_ordered_files_give_the_links_of_the_replay(spark, small):
    # Made-up files: the second file of the first day repeats movie 1 with other values, which its day ignores.
    lines = [
        ("20240101_080000_00001", 1, "1", "Drama", "en"),
        ("20240101_090000_00002", 1, "1", "Horror", "fr"),
        ("20240101_090000_00002", 2, "2", "Comedy", "de"),
        ("20240101_090000_00002", 3, None, "Western", "it"),
        ("20240102_080000_00003", 1, "1", "Crime", "en"),
    ]
    rows = spark.createDataFrame(lines, "batch_id string, line_no long, id string, genres string, original_language string")
    rows = rows.select("batch_id", "line_no", *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in CATALOG_COLUMNS])
    batches = sorted({line[0] for line in lines})
    files = spark.createDataFrame(
        [(b, dt.datetime.strptime(b[:15], "%Y%m%d_%H%M%S"), ["id", "genres", "original_language"]) for b in batches],
        "batch_id string, captured_at timestamp, header array<string>",
    )
    t = FeedTables(spark, small)
    prior = PriorTables(movies=t.warehouse_movies.limit(0), languages=t.warehouse_languages, genres=t.warehouse_genres)
    run_ts = F.lit("2024-02-01").cast("timestamp")

    replayed = Warehouse(spark, scratch_path(spark, "test-replayed"))
    ingest_days(replayed, rows, files, batches)
    want = replay(replayed, files, batches, prior, run_ts, with_profile=False)

    landing, checkpoint = scratch_path(spark, "test-landing"), scratch_path(spark, "test-progress")
    streamed = Warehouse(spark, scratch_path(spark, "test-streamed"))
    for batch in batches:
        rows.where(F.col("batch_id") == batch).coalesce(1).write.mode("append").parquet(landing)
        got = run_catalog_stream(spark, landing, files, streamed, prior, run_ts, checkpoint, rows.schema)
    assert _links(streamed) == _links(replayed)
    assert ("bridge_movie_genre", 1, "Horror") not in _links(streamed)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
