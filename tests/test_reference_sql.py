import datetime as dt
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from reelhouse import jobs
from reelhouse.operators import clean, quality, runlog
from reelhouse.plans import warehouse_sql as W

TABLES = ["catalog_rows", "snapshot_files", "load_runs", "warehouse_languages", "warehouse_movies", "warehouse_genres"]

CASES = [
    ("layer_latency", runlog.LAYER_LATENCY_SQL, ["layer"]),
    ("pending_batches", runlog.PENDING_BATCHES_SQL, ["batch_id"]),
    ("normalize_nulls", clean.NORMALIZE_NULLS_SQL, ["batch_id", "line_no"]),
    ("dedup_keep_first", clean.FIRST_ROW_PER_ID_SQL, ["batch_id", "line_no"]),
    ("coerce_boolean", clean.ADULT_FLAG_SQL, ["batch_id", "line_no"]),
    ("expect_not_null", quality.NOT_NULL_RULES_SQL, ["rule_id"]),
    ("expect_regex", quality.LANGUAGE_CODE_RULE_SQL, ["rule_id"]),
    ("expect_in_set", quality.STATUS_SET_RULE_SQL, ["rule_id"]),
    ("expect_unique", quality.REPEATED_ID_RULE_SQL, ["rule_id"]),
    ("expect_column_exists", quality.COLUMN_PRESENCE_SQL, ["batch_id", "column_name"]),
    ("coerce_numeric", W.COERCE_NUMERIC_SQL, ["batch_id", "line_no"]),
    ("coerce_date", W.COERCE_DATE_SQL, ["batch_id", "line_no"]),
    ("derive_profit", W.DERIVE_PROFIT_SQL, ["batch_id", "line_no"]),
    ("project_staging", W.PROJECT_STAGING_SQL, ["batch_id", "line_no"]),
    ("fill_defaults", W.FILL_DEFAULTS_SQL, ["batch_id", "line_no"]),
    ("drop_null_keys", W.DROP_NULL_KEYS_SQL, ["batch_id", "line_no"]),
    ("dim_movies", W.DIM_MOVIES_SQL, ["movie_id"]),
    ("dim_language", W.DIM_LANGUAGE_SQL, ["id"]),
    ("dim_status", W.DIM_STATUS_SQL, ["id"]),
    ("fact_movies", W.FACT_MOVIES_SQL, ["movie_id"]),
    ("total_movies", W.TOTAL_MOVIES_SQL, ["value"]),
    ("total_revenue", W.TOTAL_REVENUE_SQL, ["value"]),
    ("average_rating", W.AVERAGE_RATING_SQL, ["value"]),
    ("total_languages", W.TOTAL_LANGUAGES_SQL, ["value"]),
    ("dashboard_kpis", W.DASHBOARD_KPIS_SQL, ["total_movies"]),
    ("top_profit", W.TOP_PROFIT_SQL, ["rank"]),
    ("top_profit_unfiltered", W.TOP_PROFIT_UNFILTERED_SQL, ["rank"]),
    ("revenue_by_language", W.REVENUE_BY_LANGUAGE_SQL, ["language_code"]),
    ("revenue_by_language_all", W.REVENUE_BY_LANGUAGE_ALL_SQL, ["language_code"]),
    ("rating_by_language", W.RATING_BY_LANGUAGE_SQL, ["language_code"]),
    ("top_popularity", W.TOP_POPULARITY_SQL, ["rank"]),
    ("status_distribution", W.STATUS_DISTRIBUTION_SQL, ["status"]),
    ("movies_by_year", W.MOVIES_BY_YEAR_SQL, ["release_year"]),
    ("profile_language_distribution", W.PROFILE_LANGUAGE_DISTRIBUTION_SQL, ["rank"]),
    ("silver_refresh", W.LATEST_SILVER_SQL, ["batch_id", "line_no"]),
    ("parquet_partition_sink", W.SILVER_ROWS_SQL, ["batch_id", "line_no"]),
    ("load_change_summary", W.LOAD_CHANGE_SUMMARY_SQL, ["change"]),
    ("profile_nulls", W.PROFILE_NULLS_SQL, ["column_name"]),
    ("profile_numeric", W.PROFILE_NUMERIC_SQL, ["column_name"]),
    ("profile_median", W.PROFILE_MEDIAN_SQL, ["column_name"]),
    ("profile_skew", W.PROFILE_SKEW_SQL, ["column_name"]),
    ("profile_top_revenue", W.PROFILE_TOP_REVENUE_SQL, ["rank"]),
    ("profile_top_rated", W.PROFILE_TOP_RATED_SQL, ["rank"]),
    ("profile_categorical_columns", W.PROFILE_CATEGORICAL_COLUMNS_SQL, ["column_name"]),
    ("profile_top_categories", W.PROFILE_TOP_CATEGORIES_SQL, ["column_name", "rank"]),
    ("bridge_movie_language", W.BRIDGE_MOVIE_LANGUAGE_SQL, ["movie_id", "language_id"]),
    ("validation_suite", W.VALIDATION_SUITE_SQL, ["rule_id"]),
    ("expect_between", W.RANGE_RULES_SQL, ["rule_id"]),
    ("expect_type", W.TYPE_RULES_SQL, ["rule_id"]),
    ("unexpected_rows", W.UNEXPECTED_ROWS_SQL, ["batch_id", "line_no", "rule_id"]),
    ("normalize_multivalue", W.NORMALIZE_MULTIVALUE_SQL, ["batch_id", "line_no"]),
    ("explode_multivalue", W.EXPLODE_MULTIVALUE_SQL, ["batch_id", "line_no", "field", "position"]),
    ("dim_genre", W.DIM_GENRE_SQL, ["genre_id"]),
    ("dim_production_company", W.DIM_PRODUCTION_COMPANY_SQL, ["company_id"]),
    ("dim_production_country", W.DIM_PRODUCTION_COUNTRY_SQL, ["country_id"]),
    ("bridge_movie_genre", W.BRIDGE_MOVIE_GENRE_SQL, ["movie_id", "genre_id"]),
    ("bridge_movie_production_company", W.BRIDGE_MOVIE_PRODUCTION_COMPANY_SQL, ["movie_id", "production_company_id"]),
    ("bridge_movie_production_country", W.BRIDGE_MOVIE_PRODUCTION_COUNTRY_SQL, ["movie_id", "production_country_id"]),
    ("raw_snapshot_sink", W.RAW_ROWS_SQL, ["batch_id", "line_no"]),
    ("latest_partition_scan", W.LATEST_RAW_ROWS_SQL, ["batch_id", "line_no"]),
    ("quality_gate", W.QUALITY_GATE_SQL, ["batch_id"]),
    ("validation_history", W.VALIDATION_HISTORY_SQL, ["batch_id"]),
    ("movie_history", W.MOVIE_HISTORY_SQL, ["movie_id", "valid_from"]),
    ("stale_links", W.STALE_LINKS_SQL, ["bridge", "movie_id", "member"]),
    ("profile_drift", W.PROFILE_DRIFT_SQL, ["ingest_date", "column_name"]),
    ("duplicate_movies", W.DUPLICATE_MOVIES_SQL, ["movie_id"]),
    ("merge_duplicate_movies", W.FILMS_SQL, ["film_id"]),
    ("dashboard_history", W.DASHBOARD_HISTORY_SQL, ["ingest_date"]),
    ("conform_dimensions", W.CONFORM_DIMENSIONS_SQL, ["dimension", "member_key"]),
    ("load_reconciliation", W.LOAD_RECONCILIATION_SQL, ["batch_id"]),
]

# Multi-step loads: each runs many small jobs, so they are compared on one table folder.
SLOW_CASES = [
    ("raw_ingest", W.RAW_ROWS_SQL, ["batch_id", "line_no"]),
    ("gold_load", W.GOLD_LOAD_SQL, ["movie_id"]),
    ("catalog_refresh", W.GOLD_LOAD_SQL, ["movie_id"]),
    ("catalog_history_load", W.HISTORY_LOAD_SQL, ["movie_id"]),
    ("resume_gold_load", W.RESUME_LOAD_SQL, ["movie_id"]),
    ("integrity_audit", W.INTEGRITY_AUDIT_SQL, ["table_name", "check_name"]),
]


def _canon(v):
    """A plain Python value for comparing results from Spark and DuckDB."""
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (np.generic,)):
        v = v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _rows(df: pd.DataFrame, keys) -> list:
    rows = [tuple(_canon(x) for x in r) for r in df.itertuples(index=False, name=None)]
    idx = [list(df.columns).index(k) for k in keys]
    return sorted(rows, key=lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx))


def _same_value(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return abs(float(x) - float(y)) <= 1e-9 * max(1.0, abs(float(y)))
    return x == y


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, sub, name, sql, keys):
    _compare(spark, f"{data_dir}/{sub}", name, sql, keys)


@pytest.mark.parametrize("name,sql,keys", SLOW_CASES, ids=[c[0] for c in SLOW_CASES])
def test_load_matches_reference_sql(spark, data_dir, name, sql, keys):
    _compare(spark, f"{data_dir}/sf0.001", name, sql, keys)


def _compare(spark, folder, name, sql, keys):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchdf()
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    g, w = _rows(got, keys), _rows(want, keys)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert all(_same_value(x, y) for x, y in zip(a, b)), (a, b)
