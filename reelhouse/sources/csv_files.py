"""Reading and writing catalogue snapshot files as CSV.

Snapshot files are headered CSV with standard quoting: fields holding
commas, quotes, line breaks or edge spaces are quoted, quotes are doubled,
NULL is an empty unquoted field and the empty string is ``""``.  Every field
is read as text.  Files with different headers are read in groups, one
scan per distinct header, and aligned by column name, so a column missing
from a file is NULL and reordered headers line up.

A record's ``line_no`` is its 1-based position in its file.  Several tasks
read one file: each counts the quotes of its own stretch of lines, and adding
those counts up tells which line breaks stand inside a quoted field.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelhouse.schema import CATALOG_COLUMNS
from reelhouse.session import stored

# An unquoted empty field is NULL and a quoted one ("") is the empty string.
# Spark nulls any field equal to ``nullValue``, so the reader is given a
# marker no feed value holds; the CSV parser substitutes it for unquoted
# empty fields only.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"

# Reader and writer options that keep every value byte for byte.
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "maxCharsPerColumn": "-1",
    "enforceSchema": "true",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


@dataclass(frozen=True)
class SnapshotFile:
    """One snapshot file: where it is, its batch id and its header."""

    path: str
    batch_id: str
    header: tuple[str, ...]


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


LINE_SCHEMA = (
    "file string, block long, value string, line long, parity long, odd long, if_outside long, if_inside long"
)


def quoted_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of text files with what each split of a file can tell about its own quotes.

    ``line`` is the place in the split and ``odd`` is 1 if the line changes
    between inside and outside quotes.  ``parity`` is 1 if an odd number of
    quotes stands before the line in its split.  ``if_outside`` and
    ``if_inside`` count the records begun so far if the split itself begins
    outside or inside quotes.  Blank lines begin no record.
    """

    def annotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, line, quotes, begun = None, 0, 0, [0, 0]
        for batch in batches:
            runs = pc.run_end_encode(batch["split"])
            start = 0
            for split, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
                if split != current:
                    current, line, quotes, begun = split, 0, 0, [0, 0]
                part = batch.slice(start, end - start)
                start = end
                odd = pc.count_substring(part["value"], '"').to_numpy(zero_copy_only=False).astype(np.int64) % 2
                parity = (quotes + np.cumsum(odd) - odd) % 2
                solid = ~pc.is_in(part["value"], pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
                counts = [begun[side] + np.cumsum(solid & (parity == side)) for side in (0, 1)]
                places = np.arange(line, line + len(odd))
                columns = [part["file"], part["block"], part["value"], *map(pa.array, (places, parity, odd, *counts))]
                names = ["file", "block", "value", "line", "parity", "odd", "if_outside", "if_inside"]
                yield pa.RecordBatch.from_arrays(columns, names)
                line, quotes, begun = line + len(odd), quotes + int(odd.sum()), [int(c[-1]) for c in counts]

    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(*place, "value")
    return lines.withColumn("split", F.concat_ws(" ", "block", "file")).mapInArrow(annotate, LINE_SCHEMA)


def csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Text of every CSV record as ``(file, record, text)``, numbered from 1 within its file, header included.

    Only records that hold line breaks are shuffled, to join their lines.
    """
    lines = stored(quoted_lines(spark, paths), "csv-lines")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"), F.max("if_outside").alias("outside"), F.max("if_inside").alias("inside"))
    splits = splits.withColumn("quoted", F.coalesce(F.sum("odd").over(before) % 2, F.lit(0)))
    begun = F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside"))
    splits = splits.withColumn("earlier", F.coalesce(F.sum(begun).over(before), F.lit(0)))
    # One short row for each split of a file, which Spark makes up to 128 MB large.
    placed = lines.join(F.broadcast(splits.select("file", "block", "quoted", "earlier")), ["file", "block"])
    number = F.col("earlier") + F.when(F.col("quoted") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    outside = F.col("parity") == F.col("quoted")
    placed = placed.select("file", "block", "line", "value", "odd", number.alias("record"), outside.alias("outside"))
    single = F.col("outside") & (F.col("odd") == 0)
    whole = placed.where(single & ~F.col("value").isin("", "\r")).select("file", "record", F.col("value").alias("text"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where(~single).groupBy("file", "record").agg(F.array_join(pieces["value"], "\n").alias("text"))
    return whole.unionByName(joined)


def read_csv_group(spark: SparkSession, files: Sequence[SnapshotFile]) -> DataFrame:
    """Rows of files sharing one header, with ``batch_id`` and ``line_no``."""
    header = files[0].header
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"} | {"lineSep": "\n"}
    records = csv_records(spark, [f.path for f in files]).where("record > 1")
    fields = F.from_csv(F.regexp_replace("text", r"\r\z", ""), _text_schema(header).toDDL(), options)
    batch = F.create_map(*[F.lit(x) for f in files for x in (f.path, f.batch_id)])
    cols = [F.col(f"fields.`{c}`") if c in header else F.lit(None).cast("string").alias(c) for c in CATALOG_COLUMNS]
    return records.withColumn("fields", fields).select(
        F.coalesce(batch[F.col("file")], F.regexp_extract("file", r"dataset_([^/]+)\.csv", 1)).alias("batch_id"),
        (F.col("record") - 1).alias("line_no"),
        *cols,
    )


def scan_snapshots(spark: SparkSession, files: Sequence[SnapshotFile]) -> DataFrame:
    """All records of the given files, aligned to the catalogue columns by name."""
    if not files:
        raise FileNotFoundError("no snapshot file to read")
    by_header: dict[tuple[str, ...], list[SnapshotFile]] = {}
    for f in files:
        by_header.setdefault(tuple(f.header), []).append(f)
    parts = [read_csv_group(spark, group) for group in by_header.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def by_snapshot(rows: DataFrame, batches: Sequence[str]) -> DataFrame:
    """Rows of the given batches in line order, each batch in a task of its own, with its id also as ``snapshot``."""
    numbers = rows.sparkSession.createDataFrame([*zip(batches, range(len(batches)), strict=True)], "snapshot string, _task int")
    placed = rows.join(F.broadcast(numbers), F.col("batch_id") == F.col("snapshot"))  # one short row for each file
    return placed.repartitionById(max(1, len(batches)), F.col("_task")).sortWithinPartitions("snapshot", "line_no").drop("_task")


def write_files(rows: DataFrame, headers: Mapping[str, Sequence[str]], root: str) -> None:
    """Write each batch as one CSV file with its own header, below ``root/snapshot=<batch_id>``.

    The headers have equally many columns, in any order.  All files are
    written in one pass over the rows, and a batch without rows gets a file too.
    """
    names = sorted(set().union(*headers.values()))
    files = rows.sparkSession.createDataFrame(
        [(batch, [*header], [names.index(c) for c in header]) for batch, header in headers.items()],
        "batch_id string, fields array<string>, places array<int>",
    )
    # The join, with one short row for each file, puts the values of a row in the order of its file.
    values = rows.select("batch_id", "line_no", F.array(*names).alias("values")).join(F.broadcast(files), "batch_id")
    body = values.select("batch_id", "line_no", F.transform("places", lambda i: F.get("values", i)).alias("fields"))
    heads = files.select("batch_id", F.lit(None).cast("long").alias("line_no"), "fields")  # NULL sorts before the first line
    lines = by_snapshot(heads.unionByName(body), list(headers))
    columns = [F.get("fields", F.lit(i)).alias(f"_{i}") for i in range(len(next(iter(headers.values()))))]
    lines.select(*columns, "snapshot").write.options(**WRITE_OPTIONS | {"header": "false"}).partitionBy("snapshot").csv(root)


def write_snapshots(rows: DataFrame, batches: Sequence[str], header: Sequence[str], root: str) -> None:
    """Write each batch as one headered CSV file in ``header`` order, below ``root/snapshot=<batch_id>``."""
    write_files(rows, dict.fromkeys(batches, header), root)


_DAY_IN_PATH = re.compile(r"/(\d{4})/(\d{2})/(\d{2})/")


def path_day(path: str) -> dt.date | None:
    """Capture day of a file stored under ``.../YYYY/MM/DD/...``."""
    m = _DAY_IN_PATH.search(path)
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None


def scan_latest_day(spark: SparkSession, files: Sequence[SnapshotFile]) -> DataFrame:
    """All records of the files stored under the greatest capture-day folder.

    Days are compared as dates.  Fails clearly when no file sits under a day
    folder.
    """
    dated = [(path_day(f.path), f) for f in files]
    days = [d for d, _ in dated if d is not None]
    if not days:
        raise FileNotFoundError("no snapshot file is stored under a capture-day folder")
    newest = max(days)
    return scan_snapshots(spark, [f for d, f in dated if d == newest])
