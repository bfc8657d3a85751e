"""Sources and sinks: exact round trips and the film export dialect."""

from __future__ import annotations

import csv
import glob
import io
import os
import random
from storeflow.sources.text import read_ordered_lines, text_scan, text_scan_large, write_ordered_lines


def write_file(path: str, body: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(body)


def test_text_scan_and_ordered_lines(spark, scratch):
    write_file(f"{scratch}/up/a.txt", "x\r\ny\n")
    write_file(f"{scratch}/up/sub/b.txt", "")
    write_file(f"{scratch}/up/c.txt", "last")
    got = sorted((r.path, r.line_no, r.line) for r in text_scan(spark, f"{scratch}/up").collect())
    assert got == [("a.txt", 1, "x\r"), ("a.txt", 2, "y"), ("c.txt", 1, "last")]
    lines = spark.createDataFrame([("p/1", 2, "second"), ("p/1", 1, "first"), ("q", 1, "only")],
                                  "path string, position int, line string")
    write_ordered_lines(lines, "path", "position", "line", f"{scratch}/out")
    back = sorted(tuple(r) for r in read_ordered_lines(spark, f"{scratch}/out", "path").collect())
    assert back == [("p/1", 1, "first"), ("p/1", 2, "second"), ("q", 1, "only")]


def test_large_text_has_the_same_lines_however_it_is_split(spark, scratch):
    draw = random.Random(6)
    bodies = {
        "a.txt": "".join(draw.choices(["\n", "\r\n", "x", "é", "汉字", "\x0b", "long " * 20], k=250)),
        "b/marked.txt": "\ufefffirst\nsecond\n", "b/marked_open.txt": "\ufefffirst\n\n\nlast", "empty.txt": "", "feeds.txt": "\n\n\n", "one.txt": "x",
    }
    for name, body in bodies.items():
        write_file(f"{scratch}/large/{name}", body)
    expected = sorted((name, i, line) for name, body in bodies.items()
                      for i, line in enumerate(body.removesuffix("\n").split("\n") if body else [], start=1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (37, 1000, 1 << 27):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, text_scan_large(spark, f"{scratch}/large").collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_ordered_lines_keep_carriage_returns(spark, scratch):
    lines = spark.createDataFrame([("p", 1, "one\rtwo"), ("p", 2, "three\r")], "path string, position int, line string")
    write_ordered_lines(lines, "path", "position", "line", f"{scratch}/returns")
    assert sorted(map(tuple, read_ordered_lines(spark, f"{scratch}/returns", "path").collect())) == sorted(map(tuple, lines.collect()))


def test_many_small_text_files_are_written_by_many_tasks(spark, scratch):
    lines = spark.range(40).selectExpr("id AS file_id", "1 AS line_no", "'x' AS line")
    write_ordered_lines(lines, "file_id", "line_no", "line", f"{scratch}/out")
    files = glob.glob(f"{scratch}/out/file_id=*/part-*")
    assert len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
