"""The published star model and the dashboard panels read from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators import audit
from reelhouse.plans import analytics
from reelhouse.plans.gold import GoldBuild
from reelhouse.sources.gold_store import GoldStore


def star_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Integrity report of the star model: NULL and repeated keys, repeated names, orphan references."""
    fact = tables["fact_movies"]
    parts = [audit.null_keys(fact, "fact_movies", "movie_id"), audit.repeated(fact, "fact_movies", "movie_id", "duplicate_key")]
    for name, label, reference in (("dim_language", "language_code", "dim_language_id"), ("dim_status", "status", "dim_status_id")):
        dim = tables[name]
        parts += [
            audit.null_keys(dim, name, "id"),
            audit.repeated(dim, name, "id", "duplicate_key"),
            audit.repeated(dim, name, label, "duplicate_name"),
            audit.orphans(fact, "fact_movies", reference, dim, "id", f"orphan_{reference}"),
        ]
    return reduce(DataFrame.unionByName, parts)


def publish_star(build: GoldBuild, store: GoldStore) -> None:
    """Write the three star tables, audit them, and publish them together.

    ``store`` replaces whole tables.  After a failure the previous tables stay current.
    """
    tables = {"dim_language": build.dim_language, "dim_status": build.dim_status, "fact_movies": build.fact_movies}
    store.publish(tables, check=lambda written: audit.assert_clean(star_report(written)))


def panel_rows(panel: str, table: DataFrame, measures: list[str], label: str | None = None) -> DataFrame:
    """Rows (panel, position, measure, label, value) of one panel's table."""
    if "rank" in table.columns:
        position = F.col("rank")
    elif label is None:
        position = F.lit(1)
    else:
        order = [F.col(label)] if panel == "movies_by_year" else [F.col(measures[0]).desc(), F.col(label)]
        position = F.row_number().over(Window.orderBy(*order))  # one row per language, status or year
    numbers = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    name = F.lit(None) if label is None else F.col(label)
    placed = table.select(F.lit(panel).alias("panel"), position.cast("int").alias("position"), name.cast("string").alias("label"), numbers.alias("n"))
    return placed.select("panel", "position", "label", F.inline("n")).select("panel", "position", "measure", "label", "value")


def dashboard_panels(fact: DataFrame, dim_language: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Every number of the ten dashboard panels: (panel, position, measure, label, value).

    Single values have position 1 and no label.  Rankings keep their rank,
    years ascend, and other panels go from the greatest number down, ties by label.
    """
    panels = [
        panel_rows("total_movies", analytics.total_movies(fact), ["value"]),
        panel_rows("total_revenue", analytics.total_revenue(fact), ["value"]),
        panel_rows("average_rating", analytics.average_rating(fact), ["value"]),
        panel_rows("total_languages", analytics.total_languages(dim_language), ["value"]),
        panel_rows("top_profit", analytics.top_profit(fact), ["profit"], "title"),
        panel_rows("revenue_by_language", analytics.revenue_by_language(fact, dim_language), ["total_revenue"], "language_code"),
        panel_rows("rating_by_language", analytics.rating_by_language(fact, dim_language), ["avg_rating"], "language_code"),
        panel_rows("top_popularity", analytics.top_popularity(fact), ["popularity", "rating", "votes", "release_year", "revenue_musd"], "title"),
        panel_rows("status_distribution", analytics.status_distribution(fact, dim_status), ["total"], "status"),
        panel_rows("movies_by_year", analytics.movies_by_year(fact), ["total"], "release_year"),
    ]
    return reduce(DataFrame.unionByName, panels)
