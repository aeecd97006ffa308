"""Reading history CSV files from storage: whole lines with numbers, and the plain CSV scan."""

from __future__ import annotations

from barflow.operators.history import feed_replay, typed_rows
from barflow.sources.history import read_csv, read_lines

# An invented history file: byte-order mark, carriage returns, newest bar first.
TEXT = (
    "\ufefftime,open,high,low,close,volume\r\n"
    "2023-02-27 09:31:00,102.0,102.5,100.75,101.0,200\r\n"
    "2023-02-27 09:30:00,100.0,102.25,99.5,102.0,1.0e+02\r\n"
)


def _write(tmp_path):
    folder = tmp_path / "history"
    folder.mkdir()
    (folder / "AAPL_1min_2023-02_000.csv").write_bytes(TEXT.encode("utf-8"))
    return str(folder)


def test_read_lines_numbers_lines_per_file(spark, tmp_path):
    lines = read_lines(spark, _write(tmp_path))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert [g[1] for g in got] == [1, 2, 3, 4]
    assert got[0][2].startswith("\ufefftime") and got[3][2] == ""
    typed = sorted((r.line_no, r.symbol, r.volume) for r in typed_rows(lines).collect())
    assert typed == [(2, "AAPL", 200.0), (3, "AAPL", 100.0)]
    replay = {r.seq: r.time for r in feed_replay(lines).collect()}
    assert replay == {0: "2023-02-27 09:30:00", 1: "2023-02-27 09:31:00"}


def test_read_csv_keeps_text(spark, tmp_path):
    rows = read_csv(spark, _write(tmp_path)).collect()
    assert len(rows) == 2
    assert {r.volume for r in rows} == {"200", "1.0e+02"}
    assert all(r.file_name == "AAPL_1min_2023-02_000.csv" for r in rows)


def test_an_empty_field_is_not_a_missing_one(spark, tmp_path):
    # An invented line with an empty field and one that is too short.
    (tmp_path / "A_1min.csv").write_text('time,open,high,low,close,volume\n2023-02-27 09:31:00,,,1,1,2\n2023-02-27 09:30:00,1\n')
    rows = {r.time[-5:]: (r.open, r.high, r.volume) for r in read_csv(spark, str(tmp_path)).collect()}
    assert rows == {"31:00": ("", "", "2"), "30:00": ("1", None, None)}
