"""CSV files as other programs see them: quoting, headers and the difference between null and empty text."""

from __future__ import annotations

import csv
import io

from lodgeflow.session import new_work_dir
from lodgeflow.sources.csv_files import read_feed_csv, write_csv

# Made-up cells with everything that needs quotes, and some that need none.
CELLS = ["plain", " edge", "edge ", "\ttab", "in side", 'a "quote"', "a,comma", "two\nlines", "cr\r", "", None, "NULL", "é", "\\"]


def files_of(spark, path):
    return [r.value for r in spark.read.text(path, wholetext=True).collect()]


def test_cells_are_quoted_when_needed(spark):
    path = new_work_dir(spark, "test-csv")
    rows = spark.createDataFrame([(c, 1.5) for c in CELLS], "cell string, `the, rate` double").coalesce(1)
    write_csv(rows, path)
    [text] = files_of(spark, path)
    assert text.startswith('cell,"the, rate"\n')
    assert '\nplain,1.5\n" edge",1.5\n"edge ",1.5\n"\ttab",1.5\nin side,1.5\n' in text and '\n"",1.5\n,1.5\n' in text
    assert [r[0] for r in csv.reader(io.StringIO(text, newline=""))][1:] == [c or "" for c in CELLS]
    assert [r.cell for r in read_feed_csv(spark, path).collect()] == CELLS


def test_every_file_has_one_header(spark):
    path = new_work_dir(spark, "test-csv")
    write_csv(spark.range(0, 25, numPartitions=2).selectExpr("cast(id as string) as n"), path, max_records_per_file=5)
    files = [f.splitlines() for f in files_of(spark, path)]
    assert len(files) == 6 and all(f[0] == "n" and f.count("n") == 1 and len(f) <= 6 for f in files)
    assert sorted(int(n) for f in files for n in f[1:]) == list(range(25))
    write_csv(spark.range(0).selectExpr("cast(id as string) as n"), path)
    assert "".join(files_of(spark, path)) == ""
