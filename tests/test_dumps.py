"""The dump loaders against an independent parse with Python's csv module."""

import csv
import io
import os
import re
import zipfile

import duckdb
import pytest

from shelfwise.sources import dumps, tables

INTEGER = re.compile(r"^[+-]?[0-9]+$")


def _int(text):
    text = (text or "").strip()
    return int(text) if INTEGER.match(text) else None


def _expected(archive_rows):
    ratings, books, users, quarantined = {}, {}, {}, set()
    for path, content in archive_rows:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for name in z.namelist():
                text = z.read(name).decode("iso-8859-1")
                lines = text.split("\n")
                if lines and lines[-1] == "":
                    lines.pop()
                for no, line in enumerate(lines, start=1):
                    line = line[:-1] if line.endswith("\r") else line
                    if no == 1 or line == "" or not name.endswith(".csv"):
                        continue
                    fields = next(csv.reader([line], delimiter=";", quotechar='"', doublequote=True))
                    key = (path, no)
                    if name == "book-ratings.csv":
                        if len(fields) > 3:
                            quarantined.add((path, name, no))
                            continue
                        fields += [None] * (3 - len(fields))
                        ratings[key] = (_int(fields[0]), fields[1] or None, _int(fields[2]))
                    elif name == "books.csv":
                        fields += [None] * (2 - len(fields))
                        books[key] = (fields[0] or None, fields[1] or None)
                    elif name == "users.csv":
                        if len(fields) > 3:
                            quarantined.add((path, name, no))
                            continue
                        fields += [None] * (3 - len(fields))
                        users[key] = (_int(fields[0]), fields[1] or None, _int(fields[2]))
    return ratings, books, users, quarantined


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaders_match_python_csv(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    rows = con.execute(f"SELECT path, content FROM read_parquet('{tables.table_path(data_dir, 'dump_archives')}')").fetchall()
    ratings, books, users, quarantined = _expected(rows)
    lines = dumps.unpack_archives(tables.archives(spark, data_dir))
    got_r = {(r.path, r.line_no): (r.user_id, r.isbn, r.book_rating) for r in dumps.parse_ratings(lines).collect()}
    got_b = {(r.path, r.line_no): (r.isbn, r.book_title) for r in dumps.parse_catalog(lines).collect()}
    got_u = {(r.path, r.line_no): (r.user_id, r.location, r.age) for r in dumps.parse_profiles(lines).collect()}
    got_q = {(r.path, r.member, r.line_no) for r in dumps.quarantine(lines).collect()}
    assert got_r == ratings
    assert got_b == books
    assert got_u == users
    assert got_q == quarantined
