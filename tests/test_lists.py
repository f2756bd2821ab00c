from pyspark.sql import functions as F

from reelhouse.functions.lists import parse_name_list, parse_name_lists

# Made-up cells in the feed's mixed list formats, with the members they must give.
CASES = [
    (None, []),
    ("   ", []),
    ("Drama, Comedy", ["Drama", "Comedy"]),
    (" Drama ,, Drama", ["Drama", "Drama"]),
    ('["Action", " Drama "]', ["Action", "Drama"]),
    ("[{'id': 1, 'name': 'Horror'}]", ["Horror"]),
    ('["a", {"name": "b"}, 3, {"name": 5}, null]', ["a", "b"]),
    ('{"name": "Family"}', ["Family"]),
    ('{"name": " "}', []),
    ('{"id": 1}', ['{"id": 1}']),
    ("[1, 2]", ["[1", "2]"]),
    ('["a"], ["b"]', ['["a"]', '["b"]']),
    ("Acme, Inc.", ["Acme", "Inc."]),
    ("[]", []),
    ('["Children\'s", "Drama"]', ["Children's", "Drama"]),
    ('"Drama"', ['"Drama"']),
    ('[{"name": "x"}] junk [', ['[{"name": "x"}] junk [']),
    ("Dráma, Drama", ["Dráma", "Drama"]),
]


def test_list_rules_staged_and_single(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, g string")
    staged = [r.g for r in parse_name_lists(df, ["g"]).orderBy("i").collect()]
    single = [r.g for r in df.select("i", parse_name_list(F.col("g")).alias("g")).orderBy("i").collect()]
    expected = [e for _, e in CASES]
    assert staged == expected
    assert single == expected
