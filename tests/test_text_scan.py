"""Reading landed files as lines: nesting, byte-order marks, blanks, codecs."""

from __future__ import annotations

import gzip

import pytest

from fxpanes.sources.text import NoInputFiles, scan_lines


def _write(path, text: str, opener=open):
    path.parent.mkdir(parents=True, exist_ok=True)
    with opener(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_nested_files_with_bom_and_blank_lines(spark, scratch):
    # Made-up landed files with a byte-order mark, a blank line and broken lines.
    root = scratch / "landing"
    _write(root / "fx" / "2021-03-01" / "a.csv", "\ufeffvenue,currency,time,bid,ask\nLDN,GBP/USD,x\n\nlast\n")
    _write(root / "fx" / "2021-03-02" / "b.csv", "venue,currency,time,bid,ask\nNYC,EUR/USD,y\n")
    got = sorted(tuple(r) for r in scan_lines(spark, str(root), keep_bom=True).collect())
    assert got == sorted(
        [
            ("\ufeffvenue,currency,time,bid,ask", "fx/2021-03-01/a.csv"),
            ("LDN,GBP/USD,x", "fx/2021-03-01/a.csv"),
            ("", "fx/2021-03-01/a.csv"),
            ("last", "fx/2021-03-01/a.csv"),
            ("venue,currency,time,bid,ask", "fx/2021-03-02/b.csv"),
            ("NYC,EUR/USD,y", "fx/2021-03-02/b.csv"),
        ]
    )


def test_compressed_files_are_read(spark, scratch):
    root = scratch / "gz"
    _write(root / "d" / "a.csv.gz", "one\ntwo\n", opener=gzip.open)
    assert sorted(r.value for r in scan_lines(spark, str(root)).collect()) == ["one", "two"]


def test_root_matching_nothing_raises(spark, scratch):
    with pytest.raises(NoInputFiles):
        scan_lines(spark, str(scratch / "missing"))
    (scratch / "empty").mkdir()
    with pytest.raises(NoInputFiles):
        scan_lines(spark, str(scratch / "empty"))


def test_glob_roots_give_paths_below_the_glob(spark, scratch):
    root = scratch / "globbed"
    _write(root / "2021-03-01" / "a.csv", "one\n")
    _write(root / "2021-03-02" / "b.csv", "two\n")
    _write(root / "other" / "c.csv", "three\n")
    got = sorted(tuple(r) for r in scan_lines(spark, f"{root}/2021-*").collect())
    assert got == [("one", "2021-03-01/a.csv"), ("two", "2021-03-02/b.csv")]


def test_default_scan_stays_in_the_jvm(spark, scratch):
    root = scratch / "plain"
    _write(root / "2021-03-01" / "a.csv", "\ufeffone\ntwo\n")
    lines = scan_lines(spark, str(root))
    assert "Python" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.value for r in lines.collect()) == ["one", "two"]


def test_marks_are_refused_where_python_cannot_read(spark):
    with pytest.raises(ValueError, match="s3a"):
        scan_lines(spark, "s3a://bucket/landing", keep_bom=True)
