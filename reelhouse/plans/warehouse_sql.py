"""Reference SQL (DuckDB dialect, input tables registered as views) stating
what the silver rows, the star model, the dashboard queries, the silver
profile, the raw rule suite, the list-column parsing and the list
dimensions and bridges return.

These are independent statements of the same rules the Spark jobs
implement - per-day first row per raw id, null tokens, strict number and
date grammar, current row per movie, dimension keys - used to test the jobs.
Each ``*_SQL`` constant is one query's full result.
"""

from __future__ import annotations

from reelhouse.functions.text import NULL_TOKENS
from reelhouse.schema import CATALOG_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
# Python's white space: ASCII spaces and controls \t-\r, \x1c-\x1f, \x85 and the Unicode separators.
_WS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _bigint(s: str) -> str:
    d = f"TRY_CAST({s} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN regexp_full_match({s}, '{_NUMBER}') AND {d} = floor({d}) AND abs({d}) < 9.2e18 "
        f"THEN CAST({d} AS BIGINT) END"
    )


def _double(s: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END"


def _money(s: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DECIMAL(20,2)) END"


def _date(s: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END"


def _flag(s: str) -> str:
    return f"CASE WHEN lower({s}) IN ('true', '1') THEN true WHEN lower({s}) IN ('false', '0') THEN false END"


_PARSERS = {
    "id": _bigint, "vote_count": _bigint, "runtime": _bigint,
    "vote_average": _double, "popularity": _double,
    "revenue": _money, "budget": _money,
    "release_date": _date, "adult": _flag,
}


def _typed_select(source: str, carry: str) -> str:
    """SELECT over ``source`` with null tokens applied and every catalogue column typed."""
    nulled = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in CATALOG_COLUMNS)
    stripped = ", ".join(f"{_strip(c)} AS s_{c}" for c in _PARSERS)
    typed = ", ".join(_PARSERS[c](f"s_{c}") + f" AS {c}" if c in _PARSERS else c for c in CATALOG_COLUMNS)
    return (
        f"SELECT {carry}, {typed} FROM (SELECT *, {stripped} FROM (SELECT {carry}, {nulled} FROM {source}))"
    )


# CTEs: files (capture day per batch), silver (every day), latest (newest day),
# lang and status dimensions, cur (current row per movie) and fact.
_BASE = f"""
WITH files AS (
  SELECT batch_id, CAST(timezone('UTC', captured_at) AS DATE) AS ingest_date FROM snapshot_files
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.ingest_date, r.*,
           row_number() OVER (PARTITION BY f.ingest_date, r.id ORDER BY r.batch_id, r.line_no) AS rn
    FROM catalog_rows r JOIN files f USING (batch_id)
  ) WHERE rn = 1
),
silver AS ({_typed_select("firsts", "ingest_date, batch_id, line_no")}),
latest AS (SELECT * FROM silver WHERE ingest_date = (SELECT max(ingest_date) FROM files)),
lang AS (
  SELECT language_id AS id, language_code FROM warehouse_languages
  UNION ALL
  SELECT (SELECT coalesce(max(language_id), 0) FROM warehouse_languages)
         + row_number() OVER (ORDER BY language_code), language_code
  FROM (SELECT DISTINCT original_language AS language_code FROM silver
        WHERE original_language IS NOT NULL
          AND original_language NOT IN (SELECT language_code FROM warehouse_languages))
),
status AS (
  SELECT row_number() OVER (ORDER BY status)::BIGINT AS id, status
  FROM (SELECT DISTINCT status FROM silver WHERE status IS NOT NULL)
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, batch_id, line_no) AS rn
    FROM silver WHERE id IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT c.id AS movie_id, c.title, c.release_date, c.revenue, c.budget,
         CAST(c.revenue - c.budget AS DECIMAL(21,2)) AS profit,
         c.vote_average, c.vote_count, c.popularity,
         l.id AS dim_language_id, s.id AS dim_status_id,
         (SELECT max(arrived_at) FROM snapshot_files) AS updated_at
  FROM cur c
  LEFT JOIN lang l ON c.original_language = l.language_code
  LEFT JOIN status s ON c.status = s.status
),
fl AS (SELECT f.*, l.language_code FROM fact f JOIN lang l ON f.dim_language_id = l.id)
"""


def _mean2(x: str) -> str:
    """Mean of decimal ``x`` rounded half away from zero to 2 places, exactly."""
    total = f"sum(CAST({x} AS DECIMAL(38,10)))"
    n = f"count({x})"
    scaled = f"CAST(abs({total}) * 10000000000 AS HUGEINT)"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE sign({total}) * "
        f"(({scaled} * 200 + {n} * 10000000000) // (2 * {n} * 10000000000)) / 100.0 END"
    )


def _round(x: str, places: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


SILVER_ROWS_SQL = _BASE + "SELECT * FROM silver"
LATEST_SILVER_SQL = _BASE + "SELECT * FROM latest"
FACT_MOVIES_SQL = _BASE + "SELECT * FROM fact"
DIM_LANGUAGE_SQL = _BASE + "SELECT id::BIGINT AS id, language_code FROM lang"
DIM_STATUS_SQL = _BASE + "SELECT * FROM status"
TOTAL_MOVIES_SQL = _BASE + "SELECT count(*)::BIGINT AS value FROM fact"
TOTAL_REVENUE_SQL = _BASE + "SELECT CAST(sum(revenue) AS DECIMAL(30,2)) AS value FROM fact WHERE revenue > 0"
AVERAGE_RATING_SQL = _BASE + f"SELECT {_mean2('vote_average')} AS value FROM fact WHERE vote_average > 0"
TOTAL_LANGUAGES_SQL = _BASE + "SELECT count(*)::BIGINT AS value FROM lang"
DASHBOARD_KPIS_SQL = _BASE + f"""
SELECT (SELECT count(*) FROM fact)::BIGINT AS total_movies,
       (SELECT CAST(sum(revenue) AS DECIMAL(30,2)) FROM fact WHERE revenue > 0) AS total_revenue,
       (SELECT {_mean2('vote_average')} FROM fact WHERE vote_average > 0) AS average_rating,
       (SELECT count(*) FROM lang)::BIGINT AS total_languages
"""
TOP_PROFIT_SQL = _BASE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY profit DESC, movie_id)::INT AS rank, title, profit
  FROM fact WHERE profit IS NOT NULL
) WHERE rank <= 10
"""
TOP_PROFIT_UNFILTERED_SQL = _BASE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY profit DESC NULLS FIRST, movie_id)::INT AS rank, title, profit FROM fact
) WHERE rank <= 10
"""
REVENUE_BY_LANGUAGE_SQL = _BASE + """
SELECT language_code, CAST(sum(revenue) AS DECIMAL(30,2)) AS total_revenue
FROM fl WHERE revenue > 0 GROUP BY language_code
ORDER BY total_revenue DESC, language_code LIMIT 15
"""
REVENUE_BY_LANGUAGE_ALL_SQL = _BASE + """
SELECT language_code, CAST(sum(revenue) AS DECIMAL(30,2)) AS total_revenue
FROM fl GROUP BY language_code ORDER BY total_revenue DESC NULLS FIRST, language_code
"""
RATING_BY_LANGUAGE_SQL = _BASE + f"""
SELECT language_code, {_mean2('vote_average')} AS avg_rating
FROM fl WHERE vote_average > 0 GROUP BY language_code HAVING count(*) >= 50
"""
TOP_POPULARITY_SQL = _BASE + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY popularity DESC, movie_id)::INT AS rank, title,
         {_round('popularity', 1)} AS popularity, {_round('vote_average', 2)} AS rating,
         vote_count AS votes, year(release_date)::INT AS release_year,
         CAST(round(revenue, -5) / 1000000 AS DOUBLE) AS revenue_musd
  FROM fact WHERE popularity IS NOT NULL
) WHERE rank <= 10
"""
STATUS_DISTRIBUTION_SQL = _BASE + """
SELECT s.status, count(*)::BIGINT AS total FROM fact f JOIN status s ON f.dim_status_id = s.id
GROUP BY s.status ORDER BY total DESC
"""
MOVIES_BY_YEAR_SQL = _BASE + """
SELECT year(release_date)::INT AS release_year, count(*)::BIGINT AS total
FROM fact WHERE release_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
PROJECT_STAGING_SQL = _BASE + """
SELECT batch_id, line_no, id AS movie_id, title, release_date, revenue, budget,
       CAST(revenue - budget AS DECIMAL(21,2)) AS profit, vote_average, vote_count, popularity,
       original_language, status
FROM latest
"""
FILL_DEFAULTS_SQL = _BASE + """
SELECT batch_id, line_no, id AS movie_id, coalesce(title, 'Unknown Title') AS title, release_date,
       coalesce(revenue, 0) AS revenue, coalesce(budget, 0) AS budget,
       coalesce(CAST(revenue - budget AS DECIMAL(21,2)), 0) AS profit,
       coalesce(vote_average, 0) AS vote_average, coalesce(vote_count, 0) AS vote_count,
       coalesce(popularity, 0) AS popularity, original_language, status
FROM latest
"""
DROP_NULL_KEYS_SQL = _BASE + """
SELECT batch_id, line_no, id AS movie_id, title, release_date, revenue, budget,
       CAST(revenue - budget AS DECIMAL(21,2)) AS profit, vote_average, vote_count, popularity,
       original_language, status
FROM latest WHERE id IS NOT NULL
"""
DIM_MOVIES_SQL = _BASE + """
SELECT id AS movie_id, coalesce(title, 'Unknown Title') AS title, release_date,
       coalesce(revenue, 0) AS revenue, coalesce(budget, 0) AS budget,
       coalesce(CAST(revenue - budget AS DECIMAL(21,2)), 0) AS profit,
       coalesce(vote_average, 0) AS vote_average, coalesce(vote_count, 0) AS vote_count,
       coalesce(popularity, 0) AS popularity
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, line_no) AS rn
  FROM latest WHERE id IS NOT NULL
) WHERE rn = 1
"""
PROFILE_LANGUAGE_DISTRIBUTION_SQL = _BASE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, original_language)::INT AS rank,
         original_language, count(*)::BIGINT AS count
  FROM latest WHERE original_language IS NOT NULL GROUP BY original_language
) WHERE rank <= 10
"""
_ALL_ROWS = _typed_select("catalog_rows", "batch_id, line_no")
COERCE_NUMERIC_SQL = f"""
SELECT batch_id, line_no, id, vote_average, vote_count, revenue, runtime, budget, popularity FROM ({_ALL_ROWS})
"""
COERCE_DATE_SQL = f"SELECT batch_id, line_no, release_date FROM ({_ALL_ROWS})"
DERIVE_PROFIT_SQL = f"""
SELECT batch_id, line_no, revenue, budget, CAST(revenue - budget AS DECIMAL(21,2)) AS profit FROM ({_ALL_ROWS})
"""

_ATTRS = ["title", "release_date", "revenue", "budget", "profit", "vote_average", "vote_count", "popularity"]
LOAD_CHANGE_SUMMARY_SQL = DIM_MOVIES_SQL.replace(_BASE, _BASE + ", day_movies AS (", 1) + f"""
), changes AS (
  SELECT CASE WHEN b.movie_id IS NULL THEN 'kept'
              WHEN p.movie_id IS NULL THEN 'inserted'
              WHEN {" OR ".join(f"p.{c} IS DISTINCT FROM b.{c}" for c in _ATTRS)} THEN 'updated'
              ELSE 'unchanged' END AS change
  FROM warehouse_movies p FULL OUTER JOIN day_movies b ON p.movie_id = b.movie_id
)
SELECT change, count(*)::BIGINT AS movies FROM changes GROUP BY change ORDER BY change
"""

# ---- profile of the newest silver day -------------------------------------
_NUMERIC = ["id", "vote_average", "vote_count", "revenue", "runtime", "budget", "popularity"]
_CANDIDATES = ["status", "original_language", "genres", "production_companies", "production_countries",
               "spoken_languages", "keywords"]


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


PROFILE_NULLS_SQL = _BASE + ", nulls AS (" + _union(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS n FROM latest"
    for c in CATALOG_COLUMNS
) + """)
SELECT column_name, null_count::BIGINT AS null_count,
       CASE WHEN n > 0 THEN CAST(round_even(CAST(100.0 * null_count / n AS DECIMAL(38,10)), 2) AS DOUBLE) END
         AS null_percent,
       row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank
FROM nulls
"""

PROFILE_NUMERIC_SQL = _BASE + _union(
    f"""SELECT '{c}' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM latest)"""
    for c in _NUMERIC
)

PROFILE_MEDIAN_SQL = _BASE + _union(
    f"SELECT '{c}' AS column_name, quantile_cont(x, 0.5) AS median FROM (SELECT CAST({c} AS DOUBLE) AS x FROM latest)"
    for c in _NUMERIC
)

PROFILE_SKEW_SQL = _BASE + _union(
    f"""SELECT '{c}' AS column_name,
       CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0.0 ELSE skewness(x) END AS skew
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM latest)"""
    for c in _NUMERIC
)

PROFILE_TOP_REVENUE_SQL = _BASE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, batch_id, line_no)::INT AS rank, title, revenue
  FROM latest WHERE revenue IS NOT NULL
) WHERE rank <= 10
"""

PROFILE_TOP_RATED_SQL = _BASE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY vote_average DESC, batch_id, line_no)::INT AS rank, title, vote_average
  FROM latest WHERE vote_average IS NOT NULL
) WHERE rank <= 10
"""

_CATS = ", cats AS (" + _union(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, count(*) AS n, "
    f"avg(length({c})) AS mean_length FROM latest"
    for c in _CANDIDATES
) + """),
chosen AS (
  SELECT column_name, distinct_count::BIGINT AS distinct_count,
         CAST(distinct_count AS DOUBLE) / n AS distinct_ratio, mean_length
  FROM cats
  WHERE distinct_count > 0 AND CAST(distinct_count AS DOUBLE) / n <= 0.05 AND mean_length <= 50
)
"""

PROFILE_CATEGORICAL_COLUMNS_SQL = _BASE + _CATS + "SELECT * FROM chosen"

PROFILE_TOP_CATEGORIES_SQL = _BASE + _CATS + ", vals AS (" + _union(
    f"SELECT '{c}' AS column_name, {c} AS value FROM latest WHERE {c} IS NOT NULL" for c in _CANDIDATES
) + """),
counts AS (
  SELECT column_name, value, count(*)::BIGINT AS count FROM vals
  WHERE column_name IN (SELECT column_name FROM chosen) GROUP BY column_name, value
)
SELECT column_name, rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value)::INT AS rank FROM counts
) WHERE rank <= 5
"""

BRIDGE_MOVIE_LANGUAGE_SQL = _BASE + """
SELECT DISTINCT s.id AS movie_id, l.id::BIGINT AS language_id
FROM silver s JOIN lang l ON s.original_language = l.language_code
WHERE s.id IS NOT NULL
"""

# ---- rule suite on the raw rows -------------------------------------------
_NULLED = "WITH n AS (SELECT batch_id, line_no, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in CATALOG_COLUMNS
) + " FROM catalog_rows)\n"

_STATUSES = "'Rumored', 'Planned', 'In Production', 'Post Production', 'Released', 'Canceled'"

# (rule_id, rule, column, mostly, unexpected predicate) of every value rule.
_RULES = [
    (2, "not_null", "id", 1.0, "id IS NULL"),
    (5, "not_null", "title", 1.0, "title IS NULL"),
    (6, "between", "release_date", 0.99,
     f"release_date IS NOT NULL AND coalesce(NOT ({_date(_strip('release_date'))} BETWEEN DATE '1800-01-01' AND DATE '2050-12-31'), true)"),
    (7, "type", "vote_average", 1.0, f"vote_average IS NOT NULL AND {_double(_strip('vote_average'))} IS NULL"),
    (8, "type", "popularity", 1.0, f"popularity IS NOT NULL AND {_double(_strip('popularity'))} IS NULL"),
    (9, "between", "vote_average", 0.99,
     f"vote_average IS NOT NULL AND coalesce(NOT ({_double(_strip('vote_average'))} BETWEEN 0 AND 10), true)"),
    (10, "between", "vote_count", 1.0,
     f"vote_count IS NOT NULL AND coalesce(NOT ({_double(_strip('vote_count'))} >= 0), true)"),
    (11, "type", "revenue", 1.0, f"revenue IS NOT NULL AND NOT regexp_full_match({_strip('revenue')}, '[+-]?[0-9]+')"),
    (12, "type", "vote_count", 1.0, f"vote_count IS NOT NULL AND NOT regexp_full_match({_strip('vote_count')}, '[+-]?[0-9]+')"),
    (13, "between", "budget", 1.0, f"budget IS NOT NULL AND coalesce(NOT ({_double(_strip('budget'))} >= 0), true)"),
    (14, "not_null", "original_language", 1.0, "original_language IS NULL"),
    (15, "regex", "original_language", 0.98,
     "original_language IS NOT NULL AND NOT regexp_full_match(original_language, '[a-z]{2}')"),
    (16, "in_set", "status", 0.9, f"status IS NOT NULL AND status NOT IN ({_STATUSES})"),
    (17, "type", "genres", 1.0, "false"),
    (18, "type", "production_companies", 1.0, "false"),
    (19, "type", "production_countries", 1.0, "false"),
]


def _rule_row(rule_id: int, kind: str, column: str, mostly: float, bad: str) -> str:
    base = "count(*)" if kind == "not_null" else f"count({column})"
    bad_n = f"count(*) FILTER (WHERE {bad})"
    success = f"{bad_n} = 0" if kind == "not_null" else f"{base} = 0 OR ({base} - {bad_n}) / {base} >= {mostly}"
    return (
        f"SELECT {rule_id}::BIGINT AS rule_id, '{kind}' AS rule, '{column}' AS column_name, "
        f"count(*)::BIGINT AS element_count, count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS missing_count, "
        f"{bad_n}::BIGINT AS unexpected_count, "
        f"CASE WHEN {base} > 0 THEN 100.0 * {bad_n} / {base} END AS unexpected_percent, "
        f"{success} AS success FROM n"
    )


_EXISTS = {
    1: "SELECT 1::BIGINT AS rule_id, 'exists' AS rule, 'id' AS column_name, NULL::BIGINT AS element_count, "
       "NULL::BIGINT AS missing_count, NULL::BIGINT AS unexpected_count, NULL::DOUBLE AS unexpected_percent, "
       "true AS success",
    4: "SELECT 4::BIGINT, 'exists', 'title', NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, true",
}
_UNIQUE = """SELECT 3::BIGINT, 'unique', 'id', (SELECT count(*) FROM n)::BIGINT,
       (SELECT count(*) FROM n WHERE id IS NULL)::BIGINT,
       coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM n WHERE id IS NOT NULL GROUP BY id) WHERE k > 1), 0)::BIGINT,
       CASE WHEN (SELECT count(id) FROM n) > 0 THEN 100.0 * coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM n WHERE id IS NOT NULL GROUP BY id) WHERE k > 1), 0) / (SELECT count(id) FROM n) END,
       (SELECT count(id) FROM n) = 0 OR ((SELECT count(id) FROM n) - coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM n WHERE id IS NOT NULL GROUP BY id) WHERE k > 1), 0)) / (SELECT count(id) FROM n) >= 1"""


def _suite(ids) -> str:
    parts = []
    for rid in sorted(ids):
        if rid in _EXISTS:
            parts.append(_EXISTS[rid])
        elif rid == 3:
            parts.append(_UNIQUE)
        else:
            parts.extend(_rule_row(*r) for r in _RULES if r[0] == rid)
    return _NULLED + _union(parts)


VALIDATION_SUITE_SQL = _suite(range(1, 20))
RANGE_RULES_SQL = _suite({6, 9, 10, 13})
TYPE_RULES_SQL = _suite({7, 8, 11, 12, 17, 18, 19})

UNEXPECTED_ROWS_SQL = _NULLED + _union(
    [
        f"SELECT batch_id, line_no, {rid}::BIGINT AS rule_id, '{col}' AS column_name, "
        f"{'NULL::VARCHAR' if kind == 'not_null' else col} AS value FROM n WHERE {bad}"
        for rid, kind, col, _, bad in _RULES
        if bad != "false"
    ]
    + [
        "SELECT batch_id, line_no, 3::BIGINT, 'id', id FROM n "
        "WHERE id IN (SELECT id FROM n WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"
    ]
)

# ---- list columns ------------------------------------------------------------
_LISTS = ["genres", "production_companies", "production_countries"]


def _list_sql(c: str) -> str:
    """Members of list column ``c`` by the feed's rules, from columns s_<c> (stripped) and v_<c> (JSON)."""
    s, v = f"s_{c}", f"v_{c}"
    strip_x = _strip("x")
    names = (
        f"list_filter(list_transform(json_extract({v}, '$[*]'), lambda e: "
        f"CASE WHEN json_type(e) = 'VARCHAR' THEN {_strip('json_extract_string(e, ' + chr(39) + '$' + chr(39) + ')')} "
        f"WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR' "
        f"THEN {_strip('json_extract_string(e, ' + chr(39) + '$.name' + chr(39) + ')')} END), "
        f"lambda x: x IS NOT NULL AND x <> '')"
    )
    name = _strip(f"json_extract_string({v}, '$.name')")
    split = f"list_filter(list_transform(string_split({c}, ','), lambda x: {strip_x}), lambda x: x <> '')"
    return (
        f"CASE WHEN {c} IS NULL OR {s} = '' THEN []::VARCHAR[] "
        f"WHEN json_type({v}) = 'ARRAY' AND json_array_length({v}) = 0 THEN []::VARCHAR[] "
        f"WHEN json_type({v}) = 'ARRAY' AND len({names}) > 0 THEN {names} "
        f"WHEN json_type({v}) = 'OBJECT' AND json_type({v}, '$.name') = 'VARCHAR' "
        f"THEN CASE WHEN {name} = '' THEN []::VARCHAR[] ELSE [{name}] END "
        f"ELSE {split} END"
    )


def _json_of(s: str) -> str:
    swapped = f"replace({s}, '''', '\"')"
    jsonish = f"(starts_with({s}, '[') OR starts_with({s}, '{{'))"
    return (
        f"CASE WHEN {jsonish} AND json_valid({s}) THEN CAST({s} AS JSON) "
        f"WHEN {jsonish} AND json_valid({swapped}) THEN CAST({swapped} AS JSON) END"
    )


def _parsed(source: str, carry: str) -> str:
    """SELECT of ``carry`` and the three list columns parsed, over null-tokened ``source``."""
    stripped = ", ".join(f"{_strip(c)} AS s_{c}" for c in _LISTS)
    jsons = ", ".join(f"{_json_of('s_' + c)} AS v_{c}" for c in _LISTS)
    lists = ", ".join(f"{_list_sql(c)} AS {c}" for c in _LISTS)
    nulled = ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _LISTS)
    return (
        f"SELECT {carry}, {lists} FROM (SELECT *, {jsons} FROM (SELECT *, {stripped} FROM "
        f"(SELECT {carry}, {nulled} FROM {source})))"
    )


NORMALIZE_MULTIVALUE_SQL = _parsed("catalog_rows", "batch_id, line_no")

EXPLODE_MULTIVALUE_SQL = f"""
WITH keyed AS (
  SELECT *, {_bigint("s_id")} AS movie_id
  FROM (SELECT *, {_strip(f"CASE WHEN id IN ({_TOKENS}) THEN NULL ELSE id END")} AS s_id FROM catalog_rows)
),
p AS ({_parsed("keyed", "batch_id, line_no, movie_id")})
""" + _union(
    f"""SELECT batch_id, line_no, '{c}' AS field, CAST(generate_subscripts({c}, 1) AS INT) AS position, movie_id,
       unnest({c}) AS member FROM p"""
    for c in _LISTS
)

_MEMBERS = _BASE + f", parsed AS ({_parsed('silver', 'id')})"


def _dimension(field: str, key: str, name: str, prior: str | None) -> str:
    prior_rows = f"SELECT {prior}" if prior else f"SELECT NULL::BIGINT AS {key}, NULL::VARCHAR AS {name} WHERE false"
    return _MEMBERS + f""",
members AS (SELECT DISTINCT unnest({field}) AS {name} FROM parsed),
prior AS ({prior_rows}),
dim AS (
  SELECT {key}::BIGINT AS {key}, {name} FROM prior
  UNION ALL
  SELECT ((SELECT coalesce(max({key}), 0) FROM prior) + row_number() OVER (ORDER BY {name}))::BIGINT, {name}
  FROM members WHERE {name} NOT IN (SELECT {name} FROM prior)
)
"""


_GENRE = _dimension("genres", "genre_id", "genre_name", "genre_id, genre_name FROM warehouse_genres")
_COMPANY = _dimension("production_companies", "company_id", "company_name", None)
_COUNTRY = _dimension("production_countries", "country_id", "country_name", None)

DIM_GENRE_SQL = _GENRE + "SELECT * FROM dim"
DIM_PRODUCTION_COMPANY_SQL = _COMPANY + "SELECT * FROM dim"
DIM_PRODUCTION_COUNTRY_SQL = _COUNTRY + "SELECT * FROM dim"


def _bridge(dim_sql: str, field: str, key: str, name: str, bridge_key: str) -> str:
    return dim_sql + f"""
SELECT DISTINCT p.id AS movie_id, d.{key} AS {bridge_key}
FROM (SELECT id, unnest({field}) AS m FROM parsed WHERE id IS NOT NULL) p JOIN dim d ON p.m = d.{name}
"""


BRIDGE_MOVIE_GENRE_SQL = _bridge(_GENRE, "genres", "genre_id", "genre_name", "genre_id")
BRIDGE_MOVIE_PRODUCTION_COMPANY_SQL = _bridge(
    _COMPANY, "production_companies", "company_id", "company_name", "production_company_id"
)
BRIDGE_MOVIE_PRODUCTION_COUNTRY_SQL = _bridge(
    _COUNTRY, "production_countries", "country_id", "country_name", "production_country_id"
)

# ---- raw storage and file scans ------------------------------------------------
_RAW_COLUMNS = "ingest_date, r.batch_id, line_no, " + ", ".join(CATALOG_COLUMNS)
_FILE_DAYS = "WITH files AS (SELECT batch_id, CAST(timezone('UTC', captured_at) AS DATE) AS ingest_date FROM snapshot_files)\n"

RAW_ROWS_SQL = _FILE_DAYS + f"SELECT {_RAW_COLUMNS} FROM catalog_rows r JOIN files f ON r.batch_id = f.batch_id"
LATEST_RAW_ROWS_SQL = RAW_ROWS_SQL + " WHERE ingest_date = (SELECT max(ingest_date) FROM files)"

# ---- rule suite per snapshot file ----------------------------------------------
_REQUIRED = {1, 2, 3, 4, 5}


def _file_rule(rid: int, kind: str, column: str, mostly: float, bad: str) -> str:
    present = f"coalesce(list_contains(f.header, '{column}'), true)"
    if kind == "exists":
        counts = "NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE"
        success = present
        source = "(SELECT batch_id FROM n GROUP BY batch_id) g"
    else:
        if kind == "unique":
            bad_n = "coalesce(u.k, 0)"
            source = (
                "(SELECT batch_id, count(*) AS rows_n, count(id) AS nn, count(*) FILTER (WHERE id IS NULL) AS miss "
                "FROM n GROUP BY batch_id) g LEFT JOIN (SELECT batch_id, sum(k) AS k FROM (SELECT batch_id, id, count(*) AS k "
                "FROM n WHERE id IS NOT NULL GROUP BY batch_id, id) WHERE k > 1 GROUP BY batch_id) u USING (batch_id)"
            )
        else:
            bad_n = "g.bad_n"
            source = (
                f"(SELECT batch_id, count(*) AS rows_n, count({column}) AS nn, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS miss, count(*) FILTER (WHERE {bad}) AS bad_n "
                f"FROM n GROUP BY batch_id) g"
            )
        base = "g.rows_n" if kind == "not_null" else "g.nn"
        pct = f"CASE WHEN {base} > 0 THEN 100.0 * {bad_n} / {base} END"
        ok = f"{bad_n} = 0" if kind == "not_null" else f"{base} = 0 OR ({base} - {bad_n}) / {base} >= {mostly}"
        counts = (
            f"CASE WHEN {present} THEN g.rows_n END, CASE WHEN {present} THEN g.miss END, "
            f"CASE WHEN {present} THEN {bad_n} END, CASE WHEN {present} THEN {pct} END"
        )
        success = f"CASE WHEN {present} THEN {ok} ELSE false END"
    keep = "" if rid in _REQUIRED else f"WHERE {present}"
    element, missing, unexpected, percent = [x.strip() for x in counts.split(", CASE")][0:1] + [
        "CASE" + x for x in counts.split(", CASE")[1:]
    ] if kind != "exists" else ["NULL::BIGINT", "NULL::BIGINT", "NULL::BIGINT", "NULL::DOUBLE"]
    return (
        f"SELECT g.batch_id AS batch_id, {rid}::BIGINT AS rule_id, '{kind}' AS rule, '{column}' AS column_name, "
        f"{element} AS element_count, {missing} AS missing_count, {unexpected} AS unexpected_count, "
        f"{percent} AS unexpected_percent, {success} AS success "
        f"FROM {source} LEFT JOIN snapshot_files f ON g.batch_id = f.batch_id {keep}"
    )


_FILE_RULES = [(1, "exists", "id", 1.0, ""), (3, "unique", "id", 1.0, ""), (4, "exists", "title", 1.0, "")] + _RULES
PER_FILE_RESULTS_SQL = _NULLED + ", r AS (" + _union(
    _file_rule(*rule) for rule in sorted(_FILE_RULES, key=lambda r: r[0])
) + """)
SELECT * FROM r"""

QUALITY_GATE_SQL = _NULLED + ", r AS (" + _union(
    _file_rule(*rule) for rule in sorted(_FILE_RULES, key=lambda r: r[0])
) + """),
results AS (SELECT batch_id, rule_id, success FROM r),
sizes AS (SELECT batch_id, count(*)::BIGINT AS row_count FROM n GROUP BY batch_id)
SELECT s.batch_id, s.row_count, coalesce(bool_and(r.success), false) AS success,
       coalesce(list_sort(list(r.rule_id) FILTER (WHERE NOT r.success)), []::BIGINT[]) AS failed_rules
FROM sizes s LEFT JOIN results r ON s.batch_id = r.batch_id
GROUP BY s.batch_id, s.row_count
"""

# ---- movie table after loads -----------------------------------------------------
_ATTR_DIFF = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _ATTRS)


def _with_defaults(source: str) -> str:
    """Movie rows with the loader's defaults from typed silver-like rows of ``source``."""
    return f"""SELECT ingest_date, id AS movie_id, coalesce(title, 'Unknown Title') AS title, release_date,
       coalesce(revenue, 0) AS revenue, coalesce(budget, 0) AS budget,
       coalesce(CAST(revenue - budget AS DECIMAL(21,2)), 0) AS profit,
       coalesce(vote_average, 0) AS vote_average, coalesce(vote_count, 0) AS vote_count,
       coalesce(popularity, 0) AS popularity
FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_date, id ORDER BY batch_id, line_no) AS rn
  FROM {source} WHERE id IS NOT NULL
) WHERE rn = 1"""


def _load_result(day_rows: str) -> str:
    """Movie table after loading the per-(day, movie) rows of CTE ``day_rows`` in day order onto the prior table."""
    return f""",
seq AS (
  SELECT d.*, lag(struct_pack({", ".join(f"{c} := d.{c}" for c in _ATTRS)})) OVER (PARTITION BY movie_id ORDER BY ingest_date) AS prev,
         row_number() OVER (PARTITION BY movie_id ORDER BY ingest_date) AS k,
         row_number() OVER (PARTITION BY movie_id ORDER BY ingest_date DESC) AS last
  FROM {day_rows} d
),
steps AS (
  SELECT s.movie_id, s.last,
         CASE WHEN s.k = 1 THEN (p.movie_id IS NULL OR {" OR ".join(f"p.{c} IS DISTINCT FROM s.{c}" for c in _ATTRS)})
              ELSE {" OR ".join(f"s.prev.{c} IS DISTINCT FROM s.{c}" for c in _ATTRS)} END AS changed,
         {", ".join(f"s.{c}" for c in _ATTRS)}
  FROM seq s LEFT JOIN warehouse_movies p ON s.movie_id = p.movie_id
),
touched AS (
  SELECT movie_id, bool_or(changed) AS changed FROM steps GROUP BY movie_id
)
SELECT l.movie_id, {", ".join(f"l.{c}" for c in _ATTRS)},
       CASE WHEN t.changed THEN (SELECT max(arrived_at) FROM snapshot_files) ELSE p.updated_at END AS updated_at
FROM steps l JOIN touched t ON l.movie_id = t.movie_id LEFT JOIN warehouse_movies p ON l.movie_id = p.movie_id
WHERE l.last = 1
UNION ALL
SELECT movie_id, {", ".join(_ATTRS)}, updated_at FROM warehouse_movies
WHERE movie_id NOT IN (SELECT movie_id FROM touched)
"""


GOLD_LOAD_SQL = _BASE + f", day_rows AS ({_with_defaults('latest')})" + _load_result("day_rows")
HISTORY_LOAD_SQL = _BASE + f", day_rows AS ({_with_defaults('silver')})" + _load_result("day_rows")

# Resume: only days holding a file without a successful gold run, each seen up to its last such file.
_PENDING = """, pending AS (
  SELECT f.batch_id, d.ingest_date FROM snapshot_files f JOIN files d ON f.batch_id = d.batch_id
  WHERE f.batch_id NOT IN (SELECT DISTINCT batch_id FROM load_runs WHERE layer = 'gold' AND outcome = 'succeeded')
),
limits AS (SELECT ingest_date, max(batch_id) AS upto FROM pending GROUP BY ingest_date),
resumed AS (
  SELECT s.* FROM (
    SELECT f.ingest_date, r.* EXCLUDE (rn) FROM (
      SELECT r.*, row_number() OVER (PARTITION BY d.ingest_date, r.id ORDER BY r.batch_id, r.line_no) AS rn
      FROM catalog_rows r JOIN files d ON r.batch_id = d.batch_id JOIN limits l ON d.ingest_date = l.ingest_date
      WHERE r.batch_id <= l.upto
    ) r JOIN files f ON r.batch_id = f.batch_id WHERE rn = 1
  ) s
),
resumed_typed AS (""" + _typed_select("resumed", "ingest_date, batch_id, line_no") + ")"
RESUME_LOAD_SQL = _BASE + _PENDING + f", day_rows AS ({_with_defaults('resumed_typed')})" + _load_result("day_rows")

# ---- integrity audit over every dimension, bridge and the history movie table ----


def _dim_ctes(tag: str, field: str, key: str, name: str, prior: str | None) -> str:
    prior_rows = f"SELECT {prior}" if prior else f"SELECT NULL::BIGINT AS {key}, NULL::VARCHAR AS {name} WHERE false"
    return f""",
members_{tag} AS (SELECT DISTINCT unnest({field}) AS {name} FROM parsed),
prior_{tag} AS ({prior_rows}),
dim_{tag} AS (
  SELECT {key}::BIGINT AS {key}, {name} FROM prior_{tag}
  UNION ALL
  SELECT ((SELECT coalesce(max({key}), 0) FROM prior_{tag}) + row_number() OVER (ORDER BY {name}))::BIGINT, {name}
  FROM members_{tag} WHERE {name} NOT IN (SELECT {name} FROM prior_{tag})
),
bridge_{tag} AS (
  SELECT DISTINCT p.id AS movie_id, d.{key} AS member_key
  FROM (SELECT id, unnest({field}) AS m FROM parsed WHERE id IS NOT NULL) p JOIN dim_{tag} d ON p.m = d.{name}
)"""


def _checks(table: str, rel: str, key: str, name: str | None) -> list[str]:
    out = [
        f"SELECT '{table}', 'null_key', (SELECT count(*) FROM {rel} WHERE {key} IS NULL)::BIGINT",
        f"SELECT '{table}', 'duplicate_key', (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM {rel} "
        f"WHERE {key} IS NOT NULL GROUP BY {key}) WHERE k > 1)::BIGINT",
    ]
    if name:
        out.append(
            f"SELECT '{table}', 'duplicate_name', (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM {rel} "
            f"WHERE {name} IS NOT NULL GROUP BY {name}) WHERE k > 1)::BIGINT"
        )
    return out


def _orphans(table: str, rel: str, dim: str, dim_key: str) -> list[str]:
    return [
        f"SELECT '{table}', 'orphan_movie', (SELECT count(*) FROM {rel} WHERE movie_id IS NOT NULL "
        f"AND movie_id NOT IN (SELECT movie_id FROM movies))::BIGINT",
        f"SELECT '{table}', 'orphan_member', (SELECT count(*) FROM {rel} WHERE member_key IS NOT NULL "
        f"AND member_key NOT IN (SELECT {dim_key} FROM {dim} WHERE {dim_key} IS NOT NULL))::BIGINT",
    ]


_HISTORY_BODY = _load_result("day_rows")
_HISTORY_CTES, _HISTORY_SELECT = _HISTORY_BODY.split("\nSELECT l.movie_id", 1)

INTEGRITY_AUDIT_SQL = (
    _BASE
    + f", day_rows AS ({_with_defaults('silver')})"
    + _HISTORY_CTES
    + ",\nmovies AS (SELECT l.movie_id" + _HISTORY_SELECT + ")"
    + f", parsed AS ({_parsed('silver', 'id')})"
    + _dim_ctes("genre", "genres", "genre_id", "genre_name", "genre_id, genre_name FROM warehouse_genres")
    + _dim_ctes("company", "production_companies", "company_id", "company_name", None)
    + _dim_ctes("country", "production_countries", "country_id", "country_name", None)
    + """,
bridge_language AS (
  SELECT DISTINCT s.id AS movie_id, l.id::BIGINT AS member_key
  FROM silver s JOIN lang l ON s.original_language = l.language_code WHERE s.id IS NOT NULL
),
report(table_name, check_name, violations) AS (
"""
    + _union(
        _checks("dim_movies", "movies", "movie_id", None)
        + _checks("dim_language", "lang", "id", "language_code")
        + _checks("dim_status", "status", "id", "status")
        + _checks("dim_genre", "dim_genre", "genre_id", "genre_name")
        + _checks("dim_production_company", "dim_company", "company_id", "company_name")
        + _checks("dim_production_country", "dim_country", "country_id", "country_name")
        + _orphans("bridge_movie_genre", "bridge_genre", "dim_genre", "genre_id")
        + _orphans("bridge_movie_language", "bridge_language", "lang", "id")
        + _orphans("bridge_movie_production_company", "bridge_company", "dim_company", "company_id")
        + _orphans("bridge_movie_production_country", "bridge_country", "dim_country", "country_id")
    )
    + ")\nSELECT * FROM report"
)

# ---- history of the catalogue --------------------------------------------------
_STATE = ["title", "status", "original_language", "release_date", "revenue", "budget", "vote_average", "vote_count", "popularity"]

MOVIE_HISTORY_SQL = _BASE + f""",
days AS (
  SELECT *, row_number() OVER (PARTITION BY ingest_date, id ORDER BY batch_id, line_no) AS rn FROM silver WHERE id IS NOT NULL
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _STATE)} AS starts
  FROM days WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY ingest_date)
)
SELECT id AS movie_id, ingest_date AS valid_from,
       lead(ingest_date) OVER (PARTITION BY id ORDER BY ingest_date) AS valid_to, {", ".join(_STATE)}
FROM marked WHERE starts
"""

_BRIDGED = {
    "bridge_movie_genre": "genres",
    "bridge_movie_production_company": "production_companies",
    "bridge_movie_production_country": "production_countries",
    "bridge_movie_language": "CASE WHEN original_language IS NOT NULL THEN [original_language] END",
}
STALE_LINKS_SQL = _BASE + f""",
p AS ({_parsed("silver", "id, ingest_date, batch_id, line_no, original_language")}),
m AS ({_union(f"SELECT '{b}' AS bridge, id, ingest_date, batch_id, line_no, {c} AS members FROM p" for b, c in _BRIDGED.items())}),
named AS (
  SELECT *, row_number() OVER (PARTITION BY bridge, id ORDER BY ingest_date DESC, batch_id, line_no) AS rn
  FROM m WHERE id IS NOT NULL AND len(members) > 0
),
links AS (
  SELECT bridge, id, member, max(ingest_date) AS last_seen
  FROM (SELECT bridge, id, ingest_date, unnest(members) AS member FROM named) GROUP BY bridge, id, member
)
SELECT l.bridge, l.id AS movie_id, l.member, l.last_seen
FROM links l JOIN named n ON n.rn = 1 AND n.bridge = l.bridge AND n.id = l.id
WHERE NOT list_contains(n.members, l.member)
"""


def _shift(column: str, ordered: bool) -> str:
    """One drift row per pair of days for ``column``."""
    return f"""
SELECT ingest_date, '{column}' AS column_name, previous_date,
       round_even(100.0 * (max(rows_now) - max(now)) / max(rows_now), 2) AS null_percent,
       round_even(100.0 * (max(rows_then) - max(earlier)) / max(rows_then), 2) AS previous_null_percent,
       CASE WHEN max(now) > 0 AND max(earlier) > 0 THEN
         round({"max(abs(up_to))" if ordered else "sum(abs(part)) / 2"}::DOUBLE / (max(now) * max(earlier)), 6) END AS shift
FROM (
  SELECT *, sum(part) OVER (PARTITION BY ingest_date ORDER BY x) AS up_to FROM (
    SELECT *, CASE WHEN x IS NULL THEN 0 ELSE a * earlier - b * now END AS part FROM (
      SELECT *, sum(CASE WHEN x IS NOT NULL THEN a ELSE 0 END) OVER w AS now, sum(CASE WHEN x IS NOT NULL THEN b ELSE 0 END) OVER w AS earlier,
             sum(a) OVER w AS rows_now, sum(b) OVER w AS rows_then
      FROM (
        SELECT d.ingest_date, d.previous_date, s.{column} AS x, count(*) FILTER (WHERE s.ingest_date = d.ingest_date) AS a,
               count(*) FILTER (WHERE s.ingest_date = d.previous_date) AS b
        FROM pairs d JOIN silver s ON s.ingest_date IN (d.ingest_date, d.previous_date) GROUP BY ALL
      ) WINDOW w AS (PARTITION BY ingest_date)
    )
  )
) GROUP BY ingest_date, previous_date"""


PROFILE_DRIFT_SQL = _BASE + """,
pairs AS (
  SELECT * FROM (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_date
                 FROM (SELECT DISTINCT ingest_date FROM silver)) WHERE previous_date IS NOT NULL
)""" + _union(_shift(c, True) for c in [*_NUMERIC, "release_date"]) + " UNION ALL " + _union(
    _shift(c, False) for c in ["adult", *_CANDIDATES]
)

DUPLICATE_MOVIES_SQL = _BASE.replace("WITH", "WITH RECURSIVE", 1) + f""",
marks AS (
  SELECT id, imdb_id AS v, NULL::BIGINT AS y FROM cur WHERE {_strip("imdb_id")} <> ''
  UNION ALL
  SELECT * FROM (SELECT id, regexp_replace({_strip("lower(nfc_normalize(title))")}, '{_WS}+', ' ', 'g') AS v, year(release_date) AS y FROM cur)
  WHERE v <> '' AND y IS NOT NULL
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM marks a JOIN marks b ON a.v = b.v AND a.y IS NOT DISTINCT FROM b.y AND a.id <> b.id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT min(r.b) AS film_id, r.a AS movie_id, any_value(c.title) AS title FROM reach r JOIN cur c ON r.a = c.id GROUP BY r.a
"""

VALIDATION_HISTORY_SQL = PER_FILE_RESULTS_SQL.removesuffix("SELECT * FROM r") + """,
f AS (
  SELECT s.batch_id, count(rule_id) AS evaluated,
         coalesce(list_sort(list(rule_id) FILTER (WHERE NOT success)), []::BIGINT[]) AS bad,
         coalesce(list_sort(list(rule_id) FILTER (WHERE success)), []::BIGINT[]) AS good
  FROM snapshot_files s LEFT JOIN r ON s.batch_id = r.batch_id GROUP BY s.batch_id
),
g AS (SELECT *, coalesce(lag(bad) OVER (ORDER BY batch_id), []::BIGINT[]) AS earlier FROM f)
SELECT batch_id, len(bad) = 0 AS success, 'Validation completed successfully' AS message, NULL::VARCHAR AS error,
       evaluated, len(bad)::BIGINT AS failed, list_filter(bad, lambda x: NOT list_contains(earlier, x)) AS newly_failed,
       list_filter(good, lambda x: list_contains(earlier, x)) AS recovered
FROM g
"""

_CELLS_LOST = " + ".join(f"(CASE WHEN r.{c} NOT IN ({_TOKENS}) AND t.{c} IS NULL THEN 1 ELSE 0 END)" for c in _PARSERS)
LOAD_RECONCILIATION_SQL = _BASE + f""",
t AS ({_ALL_ROWS}),
raw_counts AS (
  SELECT batch_id, count(*) AS row_count, sum({_CELLS_LOST}) AS lost FROM catalog_rows r JOIN t USING (batch_id, line_no) GROUP BY batch_id
),
placed AS (
  SELECT s.*, row_number() OVER (PARTITION BY ingest_date, id ORDER BY batch_id, line_no) AS rn,
         max(ingest_date) OVER (PARTITION BY id) AS newest
  FROM silver s
),
kept AS (
  SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS keyless, count(*) FILTER (WHERE id IS NOT NULL AND rn > 1) AS shadowed,
         count(*) FILTER (WHERE id IS NOT NULL AND rn = 1 AND ingest_date < newest) AS superseded,
         count(*) FILTER (WHERE id IS NOT NULL AND rn = 1 AND ingest_date = newest) AS current
  FROM placed GROUP BY batch_id
)
SELECT f.batch_id, coalesce(row_count, 0)::BIGINT AS row_count, coalesce(row_count - n, 0)::BIGINT AS repeated, coalesce(keyless, 0) AS keyless,
       coalesce(shadowed, 0) AS shadowed, coalesce(superseded, 0) AS superseded, coalesce(current, 0) AS current, coalesce(lost, 0)::BIGINT AS lost_values
FROM files f LEFT JOIN raw_counts USING (batch_id) LEFT JOIN kept USING (batch_id)
"""

DASHBOARD_HISTORY_SQL = _BASE + f""",
days AS (SELECT DISTINCT ingest_date AS day FROM silver),
states AS (
  SELECT * FROM (
    SELECT day, s.*, row_number() OVER (PARTITION BY day, id ORDER BY ingest_date DESC, batch_id, line_no) AS rn
    FROM days JOIN silver s ON s.ingest_date <= day AND id IS NOT NULL
  ) WHERE rn = 1
),
tiles AS (
  SELECT day, count(*) AS total_movies, CAST(sum(CASE WHEN revenue > 0 THEN revenue END) AS DECIMAL(30,2)) AS total_revenue,
         {_mean2("CASE WHEN vote_average > 0 THEN vote_average END")} AS average_rating
  FROM states GROUP BY day
)
SELECT day AS ingest_date, coalesce(total_movies, 0) AS total_movies, total_revenue, average_rating,
       (SELECT count(*) FROM (SELECT language_code FROM warehouse_languages UNION
                              SELECT original_language FROM silver WHERE ingest_date <= day AND original_language IS NOT NULL)) AS total_languages
FROM days LEFT JOIN tiles USING (day)
"""

_BY_VOTES = "ORDER BY vote_count DESC NULLS LAST, movie_id"
_FILM_TEXT = ", ".join(f"first({c} {_BY_VOTES}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in ("title", "release_date", "dim_language_id", "dim_status_id"))
_FILM_MEASURES = ", ".join(
    f"coalesce(first({c} {_BY_VOTES}) FILTER (WHERE {c} > 0), first({c} {_BY_VOTES}) FILTER (WHERE {c} IS NOT NULL)) AS {c}"
    for c in ("revenue", "budget", "vote_average", "vote_count", "popularity")
)
FILMS_SQL = DUPLICATE_MOVIES_SQL.rpartition("\nSELECT ")[0] + f""",
film AS (SELECT a AS movie_id, min(b) AS film_id FROM reach GROUP BY a),
merged AS (
  SELECT coalesce(film_id, movie_id) AS film_id, list_sort(list(movie_id)) AS movie_ids, {_FILM_TEXT}, {_FILM_MEASURES}
  FROM fact LEFT JOIN film USING (movie_id) GROUP BY 1
)
SELECT film_id, movie_ids, title, release_date, revenue, budget, CAST(revenue - budget AS DECIMAL(21,2)) AS profit,
       vote_average, vote_count, popularity, dim_language_id, dim_status_id
FROM merged
"""


def _conformed(dimension: str, members: str, key: str, name: str, links: str, column: str) -> str:
    """Members of one dimension with other spellings, and their links before and after merging."""
    plain = f"regexp_replace({_strip(f'lower(nfc_normalize({name}))')}, '{_WS}+', ' ', 'g')"
    return f"""
SELECT * FROM (
  WITH d AS (
    SELECT {key} AS member_key, {name} AS member, min({key}) OVER w AS surviving_key, count(*) OVER w AS n
    FROM ({members}) WINDOW w AS (PARTITION BY {plain})
  ),
  l AS (SELECT movie_id, member_key, surviving_key FROM ({links}) k JOIN d ON k.{column} = d.member_key)
  SELECT '{dimension}' AS dimension, member_key, member, surviving_key,
         (SELECT count(*) FROM l WHERE l.member_key = d.member_key) AS movies,
         (SELECT count(DISTINCT movie_id) FROM l WHERE l.surviving_key = d.surviving_key) AS merged_movies
  FROM d WHERE n > 1
)"""


CONFORM_DIMENSIONS_SQL = " UNION ALL ".join([
    _conformed("dim_language", DIM_LANGUAGE_SQL, "id", "language_code", BRIDGE_MOVIE_LANGUAGE_SQL, "language_id"),
    _conformed("dim_genre", DIM_GENRE_SQL, "genre_id", "genre_name", BRIDGE_MOVIE_GENRE_SQL, "genre_id"),
    _conformed("dim_production_company", DIM_PRODUCTION_COMPANY_SQL, "company_id", "company_name", BRIDGE_MOVIE_PRODUCTION_COMPANY_SQL, "production_company_id"),
    _conformed("dim_production_country", DIM_PRODUCTION_COUNTRY_SQL, "country_id", "country_name", BRIDGE_MOVIE_PRODUCTION_COUNTRY_SQL, "production_country_id"),
    _conformed("dim_status", DIM_STATUS_SQL, "id", "status", FACT_MOVIES_SQL, "dim_status_id"),
])
