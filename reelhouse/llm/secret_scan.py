"""Find credentials in texts and tell live ones from widely copied examples.

Patterns find credential-shaped strings.  The hash of each string is counted
over the whole corpus by distinct repositories and owners: a string that many
owners publish is a documentation example, one that a single owner publishes
looks live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import stored

#: Kinds in the order that breaks ties between findings with the same start.
KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long unbroken strings that no kind above describes; kept if they look random.
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")

FINDING = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("digest", pa.string())])


def looks_random(value: str) -> bool:
    """Whether a string mixes letter cases and digits at over 3.5 bits a character."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values()) > 3.5


def find_credentials(text: str) -> list[tuple[int, int, int, str]]:
    """Findings ``(kind, start, end, value)`` of a text by start, then kind; positions in code points.

    The kinds assign, access and hex are searched independently, leftmost
    first and without overlap within a kind.  Opaque strings count only where
    none of those lies.
    """
    found = [(0, m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    opaque = [m for m in OPAQUE.finditer(text) if looks_random(m[0])]
    if opaque:
        taken = bytearray(len(text))
        for _, start, end, _ in found:
            taken[start:end] = b"\1" * (end - start)
        found += [(3, m.start(), m.end(), m[0]) for m in opaque if 1 not in taken[m.start() : m.end()]]
    return sorted(found, key=lambda f: (f[1], f[0]))


@F.arrow_udf(T.ArrayType(T.StructType().add("kind", "integer").add("start", "long").add("end", "long").add("digest", "string")))
def credential_findings(texts: pa.Array) -> pa.Array:
    """Findings of each text; the value itself is only kept as a SHA-256 digest."""
    rows = []
    for text in texts:
        found = find_credentials(text.as_py() or "")
        rows.append([(k, s, e, hashlib.sha256(v.encode()).hexdigest()) for k, s, e, v in found])
    return pa.array([[dict(zip(FINDING.names, f, strict=True)) for f in row] for row in rows], pa.list_(FINDING))


def scan_secrets(
    docs: DataFrame, text: str, repository: Column, owner: Column, keep: list[str], example_owners: int = 3
) -> DataFrame:
    """Rows ``(row, findings)``, one per input row, in no fixed order.

    ``row`` is a struct of the ``keep`` columns, so their names cannot clash.
    Each finding has kind (an index of ``KINDS``), start, end, repositories,
    owners and live: whether fewer than ``example_owners`` distinct owners
    publish its value anywhere in ``docs``.  NULL texts are empty and have no
    findings; a NULL repository or owner counts as one of its own.
    """
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.struct(*keep).alias("row"),
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
            credential_findings(F.col(text)).alias("findings"),
        ),
        "secrets",
    )
    hits = scanned.where(F.size("findings") > 0).select("row_id", "repository", "owner", F.explode("findings").alias("f"))
    places = hits.select("f.digest", "repository", "owner").distinct()
    # Counting in two steps keeps a string that everybody copies out of any single task.
    owners = places.select("digest", "owner").distinct().groupBy("digest").agg(F.count("*").alias("owners"))
    repositories = places.select("digest", "repository").distinct().groupBy("digest").agg(F.count("*").alias("repositories"))
    spread = stored(owners.join(repositories, "digest"), "secret-owners")
    finding = F.struct(
        F.col("f.start").alias("start"),
        F.col("f.kind").alias("kind"),
        F.col("f.end").alias("end"),
        "repositories",
        "owners",
        (F.col("owners") < example_owners).alias("live"),
    )
    judged = (
        hits.select("row_id", "f", F.col("f.digest").alias("digest"))
        .join(spread, "digest")
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_list(finding)).alias("judged"))
    )
    with_hits = scanned.where(F.size("findings") > 0).join(judged, "row_id").select("row", F.col("judged").alias("findings"))
    none = F.array().cast(with_hits.schema["findings"].dataType)
    return scanned.where(F.size("findings") == 0).select("row", none.alias("findings")).unionByName(with_hits)


def span_list(findings: Column, kinds: int = len(KINDS)) -> Column:
    """Findings of the first ``kinds`` kinds as text ``kind:start:end``, comma-joined in order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            F.filter(findings, lambda f: f["kind"] < kinds),
            lambda f: F.concat_ws(":", names[f["kind"]], f["start"].cast("string"), f["end"].cast("string")),
        ),
        ",",
    )


@F.arrow_udf(T.StringType())
def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with its spans (structs with start and end, sorted by start) replaced by ``[secret]``."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, at = [], 0
        for span in found or []:
            if span["start"] >= at:
                parts += [text[at : span["start"]], "[secret]"]
            at = max(at, span["end"])
        out.append(text if text is None else "".join(parts) + text[at:])
    return pa.array(out, pa.string())


def mask_live_secrets(docs: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """``docs`` with every live-looking credential in ``text`` masked; all rows, columns and examples stay."""
    scanned = scan_secrets(docs, text, repository, owner, docs.columns)
    live = F.filter("findings", lambda f: f["live"])
    clean = scanned.where(F.size(live) == 0).select("row.*")
    dirty = scanned.where(F.size(live) > 0).withColumn("masked", mask_spans(F.col(f"row.`{text}`"), live))
    fields = [F.col("masked").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return clean.unionByName(dirty.select(*fields))
