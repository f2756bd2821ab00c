import csv
import io

import pytest

from reelhouse.sources.csv_files import SnapshotFile, csv_records, scan_snapshots

# Made-up film rows with every kind of value that quoting has to keep.
TITLES = ["Plain", "", None, "two\nlines", 'say "hi"', "a,b", " edge ", "line\n\n\nblank", "\n", '"', "日本\r\nかな", "x" * 700, 'q"\n"q', "tail\r"]
HEADER = ("title", "id", "tagline")


def _field(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\r\n ') else value


def _file(rows, end="\n"):
    return end.join(",".join(map(_field, row)) for row in [HEADER, *rows]) + end


@pytest.fixture
def tiny_splits(spark):
    """Splits of about 100 bytes, so that many tasks read one file and quoted fields span them."""
    small = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    old = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_one_file_exactly(spark, tmp_path, tiny_splits, end):
    rows = [(TITLES[i % len(TITLES)], str(i), TITLES[i * 5 % 13]) for i in range(60)]
    path = tmp_path / "dataset_one.csv"
    path.write_bytes(_file(rows, end).encode())
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
    got = scan_snapshots(spark, [SnapshotFile(str(path), "one", HEADER)]).orderBy("line_no").collect()
    assert [(r["title"], r["id"], r["tagline"]) for r in got] == rows
    assert [r["line_no"] for r in got] == list(range(1, 61))
    assert {r["batch_id"] for r in got} == {"one"} and {r["status"] for r in got} == {None}


def test_records_of_several_files_equal_a_plain_reader(spark, tmp_path, tiny_splits):
    want = {}
    for name in ("a", "b", "c"):
        rows = [(f"{name}\n{i}" * (i % 4), str(i), "t\n" * (i % 3)) for i in range(20)]
        text = _file(rows).replace("\n", "\n\n", 1)  # a blank line after the header is no record
        (tmp_path / f"{name}.csv").write_text(text)
        want[name] = [row for row in csv.reader(io.StringIO(text)) if row]
    got = csv_records(spark, [str(tmp_path / f"{n}.csv") for n in want]).collect()
    for name, rows in want.items():
        mine = sorted((r["record"], r["text"]) for r in got if r["file"].endswith(f"/{name}.csv"))
        assert [n for n, _ in mine] == list(range(1, len(rows) + 1))
        assert [next(csv.reader(io.StringIO(text))) for _, text in mine] == rows


def test_file_with_only_a_header_has_no_rows(spark, tmp_path):
    path = tmp_path / "dataset_none.csv"
    path.write_text(_file([]))
    assert scan_snapshots(spark, [SnapshotFile(str(path), "none", HEADER)]).count() == 0


def test_snapshots_with_one_header_are_written_together(spark, tmp_path):
    from reelhouse.sources.csv_files import write_snapshots

    # Made-up rows, out of order; "c" isn't asked for.
    rows = spark.createDataFrame([("b", 2, "4"), ("a", 1, "1"), ("b", 1, "3"), ("a", 2, "2"), ("c", 1, "5")], "batch_id string, line_no long, id string")
    write_snapshots(rows.repartition(3), ["b", "a"], ["id"], str(tmp_path / "out"))
    found = {p.parent.name: p.read_text().split() for p in (tmp_path / "out").glob("*/*.csv")}
    assert found == {"snapshot=a": ["id", "1", "2"], "snapshot=b": ["id", "3", "4"]}


def test_snapshots_with_different_headers_are_written_in_one_pass(spark, tmp_path):
    from reelhouse.sources.csv_files import write_files

    # Made-up rows; "c" has none.
    rows = spark.createDataFrame([("b", 2, "4", None), ("a", 1, "1", "x,y"), ("b", 1, "3", ""), ("a", 2, None, " z")], "batch_id string, line_no long, id string, title string")
    write_files(rows.repartition(3), {"a": ["id", "title"], "b": ["title", "id"], "c": ["title", "id"]}, str(tmp_path / "out"))
    found = {p.parent.name[-1]: p for p in (tmp_path / "out").glob("snapshot=*/*.csv")}
    assert {name: p.read_text().splitlines()[0] for name, p in found.items()} == {"a": "id,title", "b": "title,id", "c": "title,id"}
    files = [SnapshotFile(str(p.rename(p.with_name(f"dataset_{name}.csv"))), name, ("id", "title") if name == "a" else ("title", "id")) for name, p in found.items()]
    got = scan_snapshots(spark, files).orderBy("batch_id", "line_no").select("batch_id", "line_no", "id", "title").collect()
    assert [tuple(r) for r in got] == [("a", 1, "1", "x,y"), ("a", 2, None, " z"), ("b", 1, "3", ""), ("b", 2, "4", None)]
