"""URL filtering by a host and path list, extended by mined association rules.

A short list of (host, path) entries decides the URLs it covers.  Those
decisions label their URLs, FP-growth mines which combinations of URL tokens
go with which decision, and the confident combinations judge the URLs that the
list does not cover.  Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored

ALLOW, BLOCK = "allow", "block"
#: Verdict tokens hold a space, which no URL token can.
VERDICT_TOKEN = "verdict "


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def list_entry(host: Column, path: Column, entries: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting entry as a struct (rule, verdict), or NULL.

    An entry (verdict, host, path) fits its host and all subdomains if the
    URL's path starts with the entry's.  Ties cannot occur: entries of equal
    length that fit the same URL are equal.
    """
    ordered = sorted(entries, key=lambda e: -len(e[1] + e[2]))
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for v, h, p in ordered
    ]
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of the host and words of the path, each marked with its part.

    Runs of digits become one token, since a page number says nothing about
    other pages.
    """
    words = F.split(F.regexp_replace(F.lower(path), r"\d+", "0"), r"[^\p{L}0-9]+")
    return F.array_distinct(
        F.concat(
            F.transform(F.filter(F.split(host, r"[.\-:@\s]+"), lambda t: t != ""), lambda t: F.concat(F.lit("h:"), t)),
            F.transform(F.filter(words, lambda t: t != ""), lambda t: F.concat(F.lit("p:"), t)),
        )
    )


def token_groups(labelled: DataFrame) -> DataFrame:
    """Rows ``(token, group)``; tokens that occur in exactly the same labelled URLs share a group.

    Grouping keeps the number of rules small: n such tokens would otherwise
    give a rule for each of their 2^n - 1 combinations, all alike.
    """
    rows = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"))
    sums = [F.sum(F.col(c) % 2**31).alias(c) for c in ("a", "b")]
    return rows.groupBy("token").agg(F.count("*").alias("n"), *sums).select("token", F.xxhash64("n", "a", "b").alias("group"))


def mine_rules(labelled: DataFrame, groups: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``(groups, verdict, confidence, support)`` from rows ``(tokens, verdict)``.

    A rule is pruned if leaving out one of its groups gives a rule of the same
    verdict and no less confidence, as it can then never change a decision.
    """
    rows = labelled.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows.select("row", "verdict", F.explode_outer("tokens").alias("token")), "labelled-tokens")
    found = rows.join(groups, "token", "left").groupBy("row", "verdict").agg(F.collect_set(F.col("group").cast("string")).alias("groups"))
    baskets = found.select(F.concat("groups", F.array(F.concat(F.lit(VERDICT_TOKEN), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT_TOKEN)).select(
        F.array_sort(F.col("antecedent").cast("array<long>")).alias("groups"),
        F.substring(F.col("consequent")[0], len(VERDICT_TOKEN) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    rules = stored(rules, "url-rules")
    shorter = rules.select(F.col("groups").alias("part"), "verdict", F.col("confidence").alias("least"))
    covered = (
        rules.select("groups", "verdict", "confidence", F.explode("groups").alias("group"))
        .withColumn("part", F.array_remove("groups", F.col("group")))
        .join(shorter, ["part", "verdict"])
        .where("least >= confidence")
        .select("groups", "verdict")
        .distinct()
    )
    return rules.join(covered, ["groups", "verdict"], "left_anti")


def judge_tokens(baskets: DataFrame, groups: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows ``(tokens, mined)`` for each distinct token set that a rule matches.

    The rules form an inverted index from group to rule.  A rule matches when
    a token of each of its groups is found; the most confident match decides,
    then the better supported, then ``block`` before ``allow``.
    """
    numbered = rules.withColumn("rule_id", F.xxhash64("groups", "verdict"))
    index = numbered.select(
        F.explode("groups").alias("group"), "rule_id", F.size("groups").alias("needed"), "verdict", "confidence", "support"
    )
    found = (
        baskets.select("tokens", F.explode("tokens").alias("token"))
        .join(groups, "token")
        .join(index, "group")
        .groupBy("tokens", "rule_id", "needed", "verdict", "confidence", "support")
        .agg(F.count_distinct("group").alias("found"))
        .where("found = needed")
    )
    best = F.max(F.struct("confidence", "support", F.col("verdict").alias("mined")))
    return found.groupBy("tokens").agg(best.alias("best")).select("tokens", F.col("best.mined").alias("mined"))


def filter_urls(
    pages: DataFrame,
    entries: Sequence[tuple[str, str, str]],
    page_id: str = "page_id",
    url: str = "url",
    min_support: float = 0.005,
    min_confidence: float = 0.8,
    default: str = ALLOW,
) -> DataFrame:
    """Judge every URL: rows ``(page_id, host, path, rule, verdict, by)``, one per input row.

    ``by`` names what decided: ``list``, ``mined`` or ``default`` (no rule
    matches, NULL and malformed URLs included).  Without any URL that the list
    covers there is nothing to learn and the default decides.  Repeated rows
    are judged alike; other columns of ``pages`` are ignored.
    """
    urls = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("entry", list_entry(F.col("host"), F.col("path"), entries))
    urls = urls.withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path"))))
    urls = stored(urls, "urls")
    labelled = urls.where("entry is not null").select("tokens", "entry.verdict")
    groups = stored(token_groups(labelled), "url-token-groups")
    rules = mine_rules(labelled, groups, min_support, min_confidence)
    judged = stored(judge_tokens(urls.where("entry is null").select("tokens").distinct(), groups, rules), "url-verdicts")
    return urls.join(judged, "tokens", "left").select(
        "page_id",
        "host",
        "path",
        F.col("entry.rule").alias("rule"),
        F.coalesce("entry.verdict", "mined", F.lit(default)).alias("verdict"),
        F.when(F.col("entry").isNotNull(), "list").when(F.col("mined").isNotNull(), "mined").otherwise("default").alias("by"),
    )
