"""Removal of old guest addresses, cell by cell, from delivered files and the hotel feed."""

from __future__ import annotations

import datetime as dt

from booking_data import data_dir
from lodgeflow.plans.guest_privacy import clean_drops, clean_hotel_rows
from lodgeflow.schema import DROPS_SCHEMA
from lodgeflow.sources.drops import drop_records
from lodgeflow.sources.tables import read_drops

LIMIT = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
OLD, NEW = LIMIT - dt.timedelta(microseconds=1), LIMIT


def test_only_cells_with_addresses_change(spark):
    # Made-up files: a quoted cell with a line break, CRLF, blank lines, short records, no line end.
    bodies = [
        ('a,e@header\r\n\r\n1,x@y.example\r\n"p,""q""","two\nlines @ z"\r\n', 'a,e@header\r\n\r\n1,\r\n"p,""q""",\r\n', 2),
        ("\n\nmail@column,b\nx@y\n,,\n\nm@n,o@p,q@r", "\n\nmail@column,b\n\n,,\n\n,,", 4),
        ('h\n"odd"x@y,"open @ quote\n', 'h\n,\n', 2),
        ("h,i\nnone,here\n", "h,i\nnone,here\n", 0), ("only@header", "only@header", 0), ("", "", 0),
    ]
    rows = [(i, "hotel", "f", OLD, body) for i, (body, _, _) in enumerate(bodies)] + [(99, "hotel", "f", NEW, bodies[0][0])]
    cleaned = clean_drops(spark.createDataFrame(rows, DROPS_SCHEMA), LIMIT)
    found = {r.drop_id: (r.body, r.addresses_removed) for r in cleaned.collect()}
    assert found == {i: (after, n) for i, (_, after, n) in enumerate(bodies)} | {99: (bodies[0][0], 0)}
    assert {r.drop_id: r.body for r in clean_drops(cleaned.drop("addresses_removed"), LIMIT).collect()} == {i: b for i, (b, _) in found.items()}


def test_given_files_keep_all_other_cells(spark):
    drops = read_drops(spark, data_dir("odd"))
    cells = lambda df: {(r.drop_id, r.record_no): r.cells for r in drop_records(df).collect()}
    landed = {r.drop_id: r.landed_at.astimezone(dt.timezone.utc) < LIMIT for r in drops.select("drop_id", "landed_at").collect()}
    before, after = cells(drops), cells(clean_drops(drops, LIMIT))
    emptied = {k: ["" if "@" in c and landed[k[0]] else c for c in v] for k, v in before.items()}
    # A record of nothing but an address becomes a blank line.
    assert [v for v in emptied.values() if v != [""]] == list(after.values())


def test_hotel_rows(spark):
    rows = spark.createDataFrame([("a@b", OLD), ("a@b", NEW), (None, NEW)], "email string, landed_at timestamp")
    assert [r.email for r in clean_hotel_rows(rows, LIMIT).collect()] == [None, "a@b", None]
