import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.clean import dedup_keep_first
from reelhouse.operators.ranking import exact_quantiles

ids = st.one_of(st.none(), st.sampled_from(["1", "1.0", " 1", "2", "", "x"]))
rows = st.lists(st.tuples(st.sampled_from(["b1", "b2", "b3"]), st.integers(1, 40), ids), min_size=1, max_size=40,
                unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, st.integers(1, 5))
def test_dedup_equals_brute_force_for_any_split(spark, data, parts):
    df = spark.createDataFrame(data, "batch_id string, line_no long, id string").repartition(parts)
    got = sorted(tuple(r) for r in dedup_keep_first(df, ["id"], ["batch_id", "line_no"]).collect())
    p = pd.DataFrame(data, columns=["batch_id", "line_no", "id"])
    p["k"] = p["id"].fillna("<null id>")
    want = p.sort_values(["batch_id", "line_no"]).drop_duplicates("k")
    assert got == sorted((b, n, None if pd.isna(i) else i) for b, n, i in want[["batch_id", "line_no", "id"]].values)
    again = sorted(tuple(r) for r in dedup_keep_first(dedup_keep_first(df, ["id"], ["batch_id", "line_no"]), ["id"], ["batch_id", "line_no"]).collect())
    assert again == got


values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values, st.integers(1, 6))
def test_quantiles_with_heavy_ties(spark, xs, parts):
    df = spark.createDataFrame([("g", x) for x in xs], "g string, v double").repartition(parts)
    r = exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75)).first()
    known = pd.Series([x for x in xs if x is not None], dtype=float)
    assert r["count"] == len(known)
    if len(known):
        want = known.quantile([0.25, 0.5, 0.75]).tolist()
        assert [r.q_0, r.q_1, r.q_2] == want
    else:
        assert r.q_0 is None
