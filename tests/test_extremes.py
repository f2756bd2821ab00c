"""Values at the edges of what the parsers, rules and dashboard queries accept."""

from pyspark.sql import functions as F

from reelhouse.functions import round_half_up
from reelhouse.functions.parse import parse_bigint, parse_decimal
from reelhouse.operators import quality
from reelhouse.operators.dimensional import extend_dimension
from reelhouse.plans import analytics


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")


def test_whole_numbers_keep_every_digit(spark):
    values = ["5.0000000000000000000000001", "-9223372036854775808.0", "9223372036854775808.0", "12.", "12.50", "1e3"]
    got = [r[0] for r in _texts(spark, values).select(parse_bigint(F.col("v"))).collect()]
    assert got == [None, -(2**63), None, 12, None, 1000]


def test_huge_exponents_neither_fail_nor_stall(spark):
    values = ["1e-999999999", "-1e-20000000", "1e999999999", "0e999999999", "0.0E-99999999999", "1e-00002", "15e+00001", "1e-9999", "e-99999", "x1e-99999"]
    got = _texts(spark, values).select(parse_decimal(F.col("v")).cast("double"), parse_bigint(F.col("v"))).collect()
    assert [r[0] for r in got] == [0, 0, None, 0, 0, 0.01, 150, 0, None, None]
    assert [r[1] for r in got] == [None, None, None, 0, 0, None, 150, None, None, None]


def test_mean_rating_counts_every_value(spark):
    ratings = lambda *v: spark.createDataFrame([(x,) for x in v], "vote_average double")
    assert analytics.average_rating(ratings(1e19, 5.0)).first()[0] == 5e18
    assert analytics.average_rating(ratings(7.12, 7.13, 0.0, None)).first()[0] == 7.13
    assert analytics.average_rating(ratings(0.0)).first()[0] is None


def test_rounding_happens_once(spark):
    df = spark.createDataFrame([(0.0499999999999,), (0.05,), (-0.25,), (1e30,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"), 1)).collect()] == [0.0, 0.1, -0.3, 1e30]


def test_language_code_with_line_break_is_unexpected(spark):
    rule = next(r for r in quality.DEFAULT_SUITE if r.kind == "regex")
    df = _texts(spark, ["en", "en\n", "en\r", "EN", "eng"]).withColumnRenamed("v", rule.column)
    assert [r[0] for r in df.select(rule.unexpected(F.col(rule.column))).collect()] == [False, True, True, True, True]


def test_new_members_get_keys_in_order(spark):
    prior = spark.createDataFrame([(7, "m0100")], "k long, n string")
    names = spark.createDataFrame([(f"m{i:04d}",) for i in range(500)] * 2 + [(None,)], "n string").repartition(5)
    got = {r["n"]: r["k"] for r in extend_dimension(prior, names, "n", "k").collect()}
    fresh = [f"m{i:04d}" for i in range(500) if i != 100]
    assert got == {"m0100": 7, **{n: 8 + i for i, n in enumerate(fresh)}}


def test_genre_totals_count_a_movie_in_full_under_each_genre(spark):
    fact = spark.createDataFrame([(1, 100, 7.0), (2, 0, 1e12), (3, -5, 0.0), (4, 9, 9.0)], "movie_id long, revenue long, vote_average double")
    fact = fact.withColumn("revenue", F.col("revenue").cast("decimal(20,2)"))
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 3)], "movie_id long, genre_id long")
    genres = spark.createDataFrame([(1, "Drama"), (2, "drama"), (3, "Noir"), (4, "Unused")], "genre_id long, genre_name string")
    got = {r[0]: (r[1] and int(r[1]), r[2]) for r in analytics.revenue_by_genre(fact, bridge, genres).collect()}
    assert got == {"Drama": (100, 7.0), "drama": (100, 500000000003.5), "Noir": (None, None)}
