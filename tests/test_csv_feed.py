"""The CSV feed reader: line numbering, header matching, parsing rules and the round trip."""

from __future__ import annotations

import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from pricestar.model import FEED_COLUMNS, MISSING_TOKENS
from pricestar.plans import load, queries


def python_scan(rows):
    """Brute-force parse of (file_name, line_no, text) rows with Python's csv module."""
    by_file = {}
    for name, line_no, text in rows:
        by_file.setdefault(name, []).append((line_no, text))
    out = []
    for name, lines in by_file.items():
        lines.sort()
        header = dict(lines).get(1)
        if header is None:
            continue
        names = [n.strip() for n in next(csv.reader([header.lstrip("﻿")]))]
        for line_no, text in lines:
            if line_no <= 2:
                continue
            fields = next(csv.reader([text])) if text else [""]
            assert len(fields) <= len(names)
            row = {}
            for c in FEED_COLUMNS:
                v = fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                row[c] = None if v is None or v in MISSING_TOKENS else v
            out.append((name, line_no, *[row[c] for c in FEED_COLUMNS]))
    return sorted(out, key=repr)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, text string")


def write_csv_files(feed_rows, folder):
    """Write feed rows back as CSV files, one per source file, each row on its own line number.

    The stored rows start at line 2 (the tag line) and leave no gaps, so a header
    followed by the rows in line order puts every row back where it was read.
    """
    by_file = {}
    for r in feed_rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, rows in by_file.items():
        rows = sorted(rows, key=lambda r: r["line_no"])
        assert [r["line_no"] for r in rows] == list(range(2, len(rows) + 2))
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(FEED_COLUMNS)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in FEED_COLUMNS])
        (folder / name).write_text(buf.getvalue())


def test_prices_and_dates_must_be_plain(spark):
    from pricestar.functions.dates import is_valid_date
    from pricestar.operators.staging import parse_price

    # Made-up values that a plain cast or a looser pattern would accept.
    for text in ("10d", "12F", "0x1p3"):
        with pytest.raises(Exception, match="is not a number"):
            spark.createDataFrame([(text,)], "price string").select(parse_price("price")).collect()
    good = spark.createDataFrame([("10",), ("1.5e2",), (".5",), ("-3.",)], "price string").select(parse_price("price")).collect()
    assert [r[0] for r in good] == [10, 150, 0.5, -3]
    dates = spark.createDataFrame([("2020-01-15\n",), ("2020-01-15",)], "d string").select(is_valid_date("d")).collect()
    assert [r[0] for r in dates] == [False, True]
