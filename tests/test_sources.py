"""Reading raw log text from day folders: line numbers, line endings and
missing days."""

import os
import random
import tempfile

import pytest

from ctrkit.sources.log_lines import current_lines, read_log_folders, restrict_days


def test_day_folders_keep_every_line(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ctrkit-logs-", dir="/tmp"), "implog")
    # Made-up log files: one with LF ends and a final newline, one with CR LF
    # ends and an empty line, and a folder outside the chosen days.
    files = {
        "2024010800/a.txt": b"first,line\nsecond,line\n",
        "2024010900/b.txt": b"x,1\r\n\r\ny,2",
        "2024011500/c.txt": b"outside\n",
    }
    for rel, data in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    got = sorted((r["src_file"], r["line_no"], r["line"]) for r in
                 read_log_folders(spark, root, ("2024-01-07", "2024-01-10")).collect())
    assert got == [
        ("implog/2024010800/a.txt", 1, "first,line"),
        ("implog/2024010800/a.txt", 2, "second,line"),
        ("implog/2024010900/b.txt", 1, "x,1\r"),
        ("implog/2024010900/b.txt", 2, "\r"),
        ("implog/2024010900/b.txt", 3, "y,2"),
    ]


@pytest.mark.parametrize("split_bytes", ["64", "1000", "100000"])
def test_lines_are_numbered_across_splits(spark, tmp_path, split_bytes):
    # Made-up files with empty, long and non-ASCII lines, byte-order marks, and names that paths encode.
    draw, mark = random.Random(3), "\ufeff"
    folder = tmp_path / "implog" / "2024010800"
    folder.mkdir(parents=True)
    texts = {"a b+c%.txt": mark + "first", "é.txt": mark + "one\ntwo\n", "empty.txt": "", "blank.txt": "\n\n",
             "large.txt": "\n".join(draw.choice(["", "é" * 9, "x" * 300, f"{i}\r"]) for i in range(500)) + "\n"}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = read_log_folders(spark, str(tmp_path / "implog")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(f"implog/2024010800/{name}", i + 1, line) for name, text in texts.items() if text
            for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    assert sorted((row.src_file, row.line_no, row.line) for row in found) == sorted(want)


def test_day_range_reaches_the_scan(spark, small_dir, capsys):
    lines = restrict_days(spark.read.parquet(f"{small_dir}/imp_log_lines.parquet"), ("2024-01-08", "2024-01-22"))
    lines.explain()
    pushed = capsys.readouterr().out.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(src_file,implog/20240108)" in pushed


def test_file_names_are_worked_out_once_per_split(spark, tmp_path, capsys):
    folder = tmp_path / "implog" / "2024010800"
    folder.mkdir(parents=True)
    (folder / "a+b c.txt").write_text("x\ny\n")
    lines = read_log_folders(spark, str(tmp_path / "implog"))
    assert {row.src_file for row in lines.collect()} == {"implog/2024010800/a+b c.txt"}
    lines.explain()
    plan = capsys.readouterr().out
    assert "regexp_extract" not in plan and "decode" not in plan.lower()


def test_the_day_of_a_path_is_found_once_per_row(spark, capsys):
    """Spark works out an expression anew wherever it is named, and matching a path is slow."""
    days = {"implog/2024010700/a": False, "implog/2024010800/a": True, "x/12024011000/a": True, "2024011100/a": False,
            "implog/2024013200/a": False, "implog/20240109/a": False, "implog/2024010900/b/a": False, "": False}
    lines = spark.createDataFrame([(path,) for path in days], "src_file string")
    chosen = restrict_days(lines, ("2024-01-08", "2024-01-10"))
    assert {row.src_file for row in chosen.collect()} == {path for path, kept in days.items() if kept}
    chosen.explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 1


def test_copies_of_lines_are_sorted_once(spark, capsys):
    """Lines need no order before they are dealt out, only where their copies meet."""
    lines = spark.createDataFrame([], "src_file string, line_no int, landed_at timestamp, line string")
    current_lines(lines.where("line_no > 0")).explain()
    assert capsys.readouterr().out.count("Sort [") == 1
