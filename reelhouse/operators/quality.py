"""Declarative data-quality rules evaluated as Spark aggregations.

A suite is a list of ``Rule`` specs.  Evaluating it is one aggregation pass
for every row-level rule (counts of NULL and unexpected values per rule,
optionally per group such as a snapshot file) plus one grouped count per
uniqueness rule.  Results come back as one row per rule:
``(rule_id, rule, column_name, element_count, missing_count,
unexpected_count, unexpected_percent, success)``.

Tolerance: rules other than ``not_null`` ignore NULLs; a rule passes when
there is no non-NULL value or ``(non_null - unexpected) / non_null >=
mostly``.  ``exists`` rules pass when the column is present.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import is_integer_text, parse_date, parse_double
from reelhouse.operators.clean import normalize_nulls
from reelhouse.session import materialize

log = logging.getLogger(__name__)

RESULT_COLUMNS = [
    "rule_id", "rule", "column_name", "element_count", "missing_count", "unexpected_count",
    "unexpected_percent", "success",
]


@dataclass(frozen=True)
class Rule:
    """One expectation on one column.

    ``kind`` is one of exists, not_null, unique, between, type, regex,
    in_set.  ``required`` rules always run and fail when their column is
    absent; the others are skipped for an absent column.
    """

    rule_id: int
    kind: str
    column: str
    mostly: float = 1.0
    required: bool = False
    low: object = None
    high: object = None
    value_type: str | None = None
    pattern: str | None = None
    values: tuple = field(default_factory=tuple)

    def unexpected(self, c: Column) -> Column | None:
        """Predicate true for a non-NULL value this rule rejects (None for exists/unique)."""
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "between":
            v = parse_date(c) if isinstance(self.low or self.high, dt.date) else parse_double(c)
            ok = v.isNotNull()
            if self.low is not None:
                ok = ok & (v >= F.lit(self.low))
            if self.high is not None:
                ok = ok & (v <= F.lit(self.high))
            return c.isNotNull() & ~ok
        if self.kind == "type":
            if self.value_type == "float":
                return c.isNotNull() & parse_double(c).isNull()
            if self.value_type == "int":
                return c.isNotNull() & ~is_integer_text(c)
            return F.lit(False)
        if self.kind == "regex":
            # Java's '$' also matches before a trailing line break; '\z' does not.
            return c.isNotNull() & ~c.rlike(self.pattern.removesuffix("$") + r"\z" * self.pattern.endswith("$"))
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(list(self.values))
        return None


# Allowed release statuses, exact and case-sensitive.
RELEASE_STATUSES = ("Rumored", "Planned", "In Production", "Post Production", "Released", "Canceled")

# The catalogue's default suite of 19 rules.
DEFAULT_SUITE: tuple[Rule, ...] = (
    Rule(1, "exists", "id", required=True),
    Rule(2, "not_null", "id", required=True),
    Rule(3, "unique", "id", required=True),
    Rule(4, "exists", "title", required=True),
    Rule(5, "not_null", "title", required=True),
    Rule(6, "between", "release_date", 0.99, low=dt.date(1800, 1, 1), high=dt.date(2050, 12, 31)),
    Rule(7, "type", "vote_average", value_type="float"),
    Rule(8, "type", "popularity", value_type="float"),
    Rule(9, "between", "vote_average", 0.99, low=0.0, high=10.0),
    Rule(10, "between", "vote_count", low=0.0),
    Rule(11, "type", "revenue", value_type="int"),
    Rule(12, "type", "vote_count", value_type="int"),
    Rule(13, "between", "budget", low=0.0),
    Rule(14, "not_null", "original_language"),
    Rule(15, "regex", "original_language", 0.98, pattern="^[a-z]{2}$"),
    Rule(16, "in_set", "status", 0.9, values=RELEASE_STATUSES),
    Rule(17, "type", "genres", value_type="str"),
    Rule(18, "type", "production_companies", value_type="str"),
    Rule(19, "type", "production_countries", value_type="str"),
)


def suite_columns(suite: Sequence[Rule] = DEFAULT_SUITE) -> list[str]:
    """Columns named by the suite, in rule order, each once."""
    seen: list[str] = []
    for r in suite:
        if r.column not in seen:
            seen.append(r.column)
    return seen


def _counts(df: DataFrame, suite: Sequence[Rule], groups: Sequence[str]) -> DataFrame:
    """One aggregation: rows, and per rule NULLs and unexpected values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for r in suite:
        if r.column not in df.columns:
            continue
        aggs.append(F.count_if(F.col(r.column).isNull()).alias(f"_null_{r.rule_id}"))
        pred = r.unexpected(F.col(r.column))
        if pred is not None:
            aggs.append(F.count_if(pred).alias(f"_bad_{r.rule_id}"))
    return df.groupBy(*groups).agg(*aggs)


def _repeated_counts(df: DataFrame, rule: Rule, groups: Sequence[str]) -> DataFrame:
    """Per group, non-NULL rows whose value occurs more than once (all occurrences)."""
    c = F.col(rule.column)
    per_value = df.where(c.isNotNull()).groupBy(*groups, rule.column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*groups).agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias(f"_bad_{rule.rule_id}")
    )


def _finish(element: Column, missing: Column, unexpected: Column, mostly: float, kind: str) -> list[Column]:
    non_null = element - missing
    if kind == "not_null":
        percent = F.when(element > 0, F.lit(100.0) * unexpected / element)
        success = unexpected == 0
    else:
        percent = F.when(non_null > 0, F.lit(100.0) * unexpected / non_null)
        success = (non_null == 0) | ((non_null - unexpected) / non_null >= F.lit(mostly))
    return [percent.cast("double"), success]


def evaluate(
    df: DataFrame,
    suite: Sequence[Rule] = DEFAULT_SUITE,
    groups: Sequence[str] = (),
    present: Callable[[str], Column] | None = None,
    group_info: DataFrame | None = None,
    every_group: bool = False,
) -> DataFrame:
    """Rule results for ``df`` as a whole or per group.

    ``present`` optionally maps a column name to whether it exists in a
    group's source (e.g. ``array_contains(header, name)`` per file), using
    columns of ``group_info``, a small table joined to the per-group counts;
    by default a column exists when the DataFrame has it.  With
    ``every_group``, groups of ``group_info`` without rows count as empty.
    """
    groups = list(groups)
    counts = _counts(df, suite, groups)
    for r in suite:
        if r.kind == "unique" and r.column in df.columns:
            repeated = _repeated_counts(df, r, groups)
            if groups:
                counts = counts.join(repeated, groups, "left")
            else:
                # Both sides are single rows.
                one = F.lit(1).alias("_one")
                counts = counts.select("*", one).join(F.broadcast(repeated.select("*", one)), "_one").drop("_one")
    if group_info is not None:
        totals = [c for c in counts.columns if c not in groups]
        counts = counts.join(group_info, groups, "full" if every_group else "left").fillna(0, totals)
    rows = []
    for r in suite:
        in_frame = r.column in df.columns
        has = F.lit(in_frame) if present is None else (F.lit(in_frame) & present(r.column))
        element = F.col("_rows").cast("bigint")
        missing = F.col(f"_null_{r.rule_id}") if in_frame else F.lit(None).cast("bigint")
        if r.kind == "exists":
            unexpected = F.lit(None).cast("bigint")
            percent, success = F.lit(None).cast("double"), has
            missing = F.lit(None).cast("bigint")
            element = F.lit(None).cast("bigint")
        else:
            if r.kind == "unique":
                unexpected = F.coalesce(F.col(f"_bad_{r.rule_id}"), F.lit(0)) if in_frame else F.lit(None)
            elif r.kind == "not_null":
                unexpected = missing
            else:
                unexpected = F.col(f"_bad_{r.rule_id}") if in_frame else F.lit(None)
            unexpected = unexpected.cast("bigint")
            percent, success = _finish(element, missing, unexpected, r.mostly, r.kind)
            # An absent column: required rules fail with NULL counts, others give no row.
            element = F.when(has, element)
            missing = F.when(has, missing)
            unexpected = F.when(has, unexpected)
            percent = F.when(has, percent)
            success = F.when(has, success).otherwise(F.lit(False))
        keep = F.lit(True) if r.required else has
        rows.append(
            F.when(
                keep,
                F.struct(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(r.kind).alias("rule"),
                    F.lit(r.column).alias("column_name"),
                    element.alias("element_count"),
                    missing.cast("bigint").alias("missing_count"),
                    unexpected.alias("unexpected_count"),
                    percent.alias("unexpected_percent"),
                    success.alias("success"),
                ),
            )
        )
    exploded = counts.select(*groups, F.explode(F.filter(F.array(*rows), lambda x: x.isNotNull())).alias("_r"))
    return exploded.select(*groups, *[F.col(f"_r.{c}").alias(c) for c in RESULT_COLUMNS])


def overall_success(results: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Conjunction of rule successes (per group)."""
    return results.groupBy(*groups).agg(F.bool_and("success").alias("success"))


def unexpected_rows(
    df: DataFrame,
    keys: Sequence[str],
    suite: Sequence[Rule] = DEFAULT_SUITE,
) -> DataFrame:
    """Every (row, rule) pair where the row's value breaks a value rule.

    NULL-checking rules report NULL values; uniqueness rules report every
    occurrence of a repeated value; other rules report non-NULL values they
    reject.  Row-level rules are checked in one pass; repeated values are
    found by a grouped count and joined back by value.
    """
    keys = list(keys)
    flagged = []
    for r in suite:
        if r.column not in df.columns:
            continue
        pred = r.unexpected(F.col(r.column))
        if pred is None:
            continue
        value = F.lit(None).cast("string") if r.kind == "not_null" else F.col(r.column).cast("string")
        flagged.append(
            F.when(
                pred,
                F.struct(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(r.column).alias("column_name"),
                    value.alias("value"),
                ),
            )
        )
    out = df.select(*keys, F.explode(F.filter(F.array(*flagged), lambda x: x.isNotNull())).alias("_r")).select(
        *keys, "_r.rule_id", "_r.column_name", "_r.value"
    )
    for r in suite:
        if r.kind != "unique" or r.column not in df.columns:
            continue
        c = F.col(r.column)
        repeated = (
            df.where(c.isNotNull()).groupBy(r.column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        )
        # A frequent id is split across tasks by adaptive skew handling when
        # the repeated set is too large to broadcast.
        hits = df.select(*keys, r.column).join(repeated.select(r.column), r.column, "inner")
        out = out.unionByName(
            hits.select(
                *keys,
                F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                F.lit(r.column).alias("column_name"),
                F.col(r.column).cast("string").alias("value"),
            )
        )
    return out


def per_file_results(
    rows: DataFrame,
    files: DataFrame,
    suite: Sequence[Rule] = DEFAULT_SUITE,
    every_file: bool = False,
) -> DataFrame:
    """Suite results for each snapshot file on that file's rows alone.

    A column missing from a file's header counts as absent for that file.
    Headers are joined to the per-file counts (one row per file), not to
    the rows.  With ``every_file``, files without rows get results too.
    """
    headers = files.select("batch_id", F.col("header").alias("_header"))
    return evaluate(
        rows,
        suite,
        groups=["batch_id"],
        present=lambda name: F.coalesce(F.array_contains(F.col("_header"), name), F.lit(True)),
        group_info=headers,
        every_group=every_file,
    )


def failed_results(rows: DataFrame) -> DataFrame:
    """Results for files whose evaluation raised: one failed row per file, without a rule id or counts."""
    fields = {"rule": F.lit("evaluation"), "success": F.lit(False)}
    types = {"rule": "string", "column_name": "string", "unexpected_percent": "double", "success": "boolean"}
    columns = [fields.get(c, F.lit(None)).cast(types.get(c, "bigint")).alias(c) for c in RESULT_COLUMNS]
    return rows.select("batch_id").distinct().select("batch_id", *columns)


def quality_gate(
    rows: DataFrame,
    files: DataFrame,
    suite: Sequence[Rule] = DEFAULT_SUITE,
) -> tuple[DataFrame, DataFrame]:
    """Decide per file whether it passed and hand every row on.

    Returns ``(rows, report)``: the input rows unchanged and one report row
    per file ``(batch_id, row_count, success, failed_rules)``, files without
    rows included.  The report is computed here, so a suite that cannot be
    evaluated reports its files as failed instead of stopping the load.
    """
    sizes = (
        files.select("batch_id", F.lit(0).alias("_n"))
        .unionByName(rows.select("batch_id", F.lit(1).alias("_n")))
        .groupBy("batch_id")
        .agg(F.sum("_n").alias("row_count"))
    )

    def report(results: DataFrame) -> DataFrame:
        per_file = results.groupBy("batch_id").agg(
            F.bool_and("success").alias("success"),
            F.sort_array(F.collect_list(F.when(~F.col("success"), F.col("rule_id")))).alias("failed_rules"),
        )
        return materialize(
            sizes.join(per_file, "batch_id", "left").select(
                "batch_id",
                "row_count",
                F.coalesce(F.col("success"), F.lit(False)).alias("success"),
                F.coalesce(F.col("failed_rules"), F.array().cast("array<bigint>")).alias("failed_rules"),
            )
        )

    try:
        return rows, report(per_file_results(normalize_nulls(rows), files, suite, every_file=True))
    except Exception as exc:
        log.warning("the quality suite could not be evaluated: %s", exc)
        return rows, report(failed_results(rows))


def _results_of(rows: DataFrame, files: DataFrame, batches: list[str], suite: Sequence[Rule]) -> DataFrame:
    """Results of the listed files in one pass; when that fails, of each half, down to the files at fault.

    ``batches`` is sorted.  A file that cannot be evaluated gives one row with
    the ``error`` and no rule.
    """
    near = F.col("batch_id").between(batches[0], batches[-1])
    try:
        results = per_file_results(normalize_nulls(rows.where(near)), files.where(near), suite, every_file=True)
        return materialize(results.withColumn("error", F.lit(None).cast("string")))
    except Exception as exc:
        if len(batches) == 1:
            log.warning("snapshot file %s could not be evaluated: %s", batches[0], exc)
            return failed_results(files.where(near)).withColumn("error", F.lit(str(exc)))
    half = len(batches) // 2
    return _results_of(rows, files, batches[:half], suite).unionByName(_results_of(rows, files, batches[half:], suite))


def every_file_results(rows: DataFrame, files: DataFrame, suite: Sequence[Rule] = DEFAULT_SUITE) -> DataFrame:
    """Every rule's result for every snapshot file, with an ``error`` where a file could not be evaluated."""
    batches = [r[0] for r in files.select("batch_id").orderBy("batch_id").collect()]  # one short id per file
    known = rows.join(files.select("batch_id"), "batch_id", "left_semi")
    if not batches:
        return per_file_results(known, files, suite).withColumn("error", F.lit(None).cast("string"))
    return _results_of(known, files, batches, suite)


def validation_history(results: DataFrame) -> DataFrame:
    """Overall result of each file, and the rules that newly fail or have recovered since the file before it.

    ``results`` are those of ``every_file_results``.  Files are compared in
    batch order; one that could not be evaluated counts as having no results.
    """

    def rules(condition: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.expr(condition), F.col("rule_id"))))

    per_file = results.groupBy("batch_id").agg(
        F.max("error").alias("error"),
        F.count("rule_id").alias("_rules"),
        rules("not success").alias("_failed"),
        rules("success").alias("_passed"),
    )
    # One row per file.
    before = F.coalesce(F.lag("_failed").over(Window.orderBy("batch_id")), F.array().cast("array<bigint>"))
    finished = F.col("error").isNull()
    return per_file.withColumn("_before", before).select(
        "batch_id",
        (finished & (F.size("_failed") == 0)).alias("success"),
        F.when(finished, "Validation completed successfully").otherwise("Validation failed").alias("message"),
        "error",
        F.when(finished, F.col("_rules")).alias("evaluated"),
        F.when(finished, F.size("_failed").cast("bigint")).alias("failed"),
        F.array_except("_failed", "_before").alias("newly_failed"),
        F.array_intersect("_passed", "_before").alias("recovered"),
    )


def warn_failures(report: DataFrame) -> list[str]:
    """Log a warning for each failed file of a gate report; returns their ids.

    The report holds one row per file, so its failures are small to collect.
    """
    failed = [r["batch_id"] for r in report.where(~F.col("success")).select("batch_id").collect()]
    for batch in failed:
        log.warning("snapshot file %s failed the quality suite; its rows are loaded anyway", batch)
    return failed


def _tokens_sql() -> str:
    from reelhouse.functions import NULL_TOKENS

    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _rule_sql(rule_id: int, kind: str, column: str, mostly: float, bad: str) -> str:
    """One result row of a value rule over the null-normalized rows ``n``."""
    return f"""
SELECT {rule_id}::BIGINT AS rule_id, '{kind}' AS rule, '{column}' AS column_name,
       count(*)::BIGINT AS element_count,
       count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS missing_count,
       count(*) FILTER (WHERE {bad})::BIGINT AS unexpected_count,
       CASE WHEN {"count(*)" if kind == "not_null" else f"count({column})"} > 0
            THEN 100.0 * count(*) FILTER (WHERE {bad}) / {"count(*)" if kind == "not_null" else f"count({column})"} END
            AS unexpected_percent,
       {"count(*) FILTER (WHERE " + bad + ") = 0" if kind == "not_null" else
        f"count({column}) = 0 OR (count({column}) - count(*) FILTER (WHERE {bad})) / count({column}) >= {mostly}"}
            AS success
FROM n"""


_NORMALIZED = "WITH n AS (SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({{tokens}}) THEN NULL ELSE {c} END AS {c}"
    for c in ("id", "title", "original_language", "status")
) + " FROM catalog_rows)"

# Reference SQL (DuckDB): NULL counts of the required columns (rules 2, 5, 14).
NOT_NULL_RULES_SQL = _NORMALIZED.format(tokens=_tokens_sql()) + " UNION ALL ".join(
    _rule_sql(i, "not_null", c, 1.0, f"{c} IS NULL") for i, c in ((2, "id"), (5, "title"), (14, "original_language"))
)

# Reference SQL: two lower-case letters for original_language (rule 15).
LANGUAGE_CODE_RULE_SQL = _NORMALIZED.format(tokens=_tokens_sql()) + _rule_sql(
    15, "regex", "original_language", 0.98,
    "original_language IS NOT NULL AND NOT regexp_full_match(original_language, '[a-z]{2}')",
)

# Reference SQL: allowed release statuses (rule 16).
STATUS_SET_RULE_SQL = _NORMALIZED.format(tokens=_tokens_sql()) + _rule_sql(
    16, "in_set", "status", 0.9,
    "status IS NOT NULL AND status NOT IN (" + ", ".join(f"'{v}'" for v in RELEASE_STATUSES) + ")",
)

# Reference SQL: every occurrence of a repeated id counts (rule 3).
REPEATED_ID_RULE_SQL = _NORMALIZED.format(tokens=_tokens_sql()) + """,
c AS (SELECT id, count(*) AS k FROM n WHERE id IS NOT NULL GROUP BY id)
SELECT 3::BIGINT AS rule_id, 'unique' AS rule, 'id' AS column_name,
       (SELECT count(*) FROM n)::BIGINT AS element_count,
       (SELECT count(*) FROM n WHERE id IS NULL)::BIGINT AS missing_count,
       coalesce((SELECT sum(k) FROM c WHERE k > 1), 0)::BIGINT AS unexpected_count,
       CASE WHEN (SELECT count(id) FROM n) > 0
            THEN 100.0 * coalesce((SELECT sum(k) FROM c WHERE k > 1), 0) / (SELECT count(id) FROM n) END
            AS unexpected_percent,
       (SELECT count(id) FROM n) = 0
         OR ((SELECT count(id) FROM n) - coalesce((SELECT sum(k) FROM c WHERE k > 1), 0)) / (SELECT count(id) FROM n) >= 1
            AS success
"""

# Reference SQL: per file and suite column, whether the header names it.
COLUMN_PRESENCE_SQL = "SELECT f.batch_id, c.column_name, list_contains(f.header, c.column_name) AS present " \
    "FROM snapshot_files f, (VALUES " + ", ".join(f"('{c}')" for c in suite_columns()) + ") AS c(column_name)"
