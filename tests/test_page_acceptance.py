"""Acceptance of landed spend pages, bodies made up for the test."""

import datetime as dt
import json

import pytest

from helpers import COUNTS, ID_FIELDS, MONEY, ROI
from spendwise.sources.spend_pages import spend_page_rejects, spend_rows

ROW = {f: "x" for f in ID_FIELDS} | {f: "1" for f in COUNTS} | {f: "2.5" for f in MONEY + ROI} | {"stat_datetime": "20250601"}


def body(code="0", **changed):
    return json.dumps({"code": code, "data": {"list": [ROW | changed]}})


CASES = [
    (body(), None), (body(show_count="5.0"), None), (body(cost="5\n"), None),
    (body(show_count="9" * 25), "field"), (body(show_count="n/a"), "field"), (body(cpc=None), "field"),
    (body(code=0), "code"), (body(code="40001"), "code"), ('{"code": "40001", "data": "none"}', "code"),
    ('{"code": "40001", "data": [1]}', "code"), ('{"code": "0"}', "code"),
    (body() + " tail", "json"), (body().replace('"', "'"), "json"), (body()[:-3], "json"), (None, "json"),
]


def test_reasons_and_values(spark):
    when = dt.datetime(2025, 6, 1, 10)
    rows = [(i, "1", when.date(), when.date(), 1, 10, when, 200, text) for i, (text, _) in enumerate(CASES)]
    pages = spark.createDataFrame(
        rows, "page_id long, advertiser_id string, range_start date, range_end date, page int, page_size int, "
        "fetched_at timestamp_ntz, http_status int, body string")
    assert {r.page_id: r.reason for r in spend_page_rejects(pages).collect()} == {i: w for i, (_, w) in enumerate(CASES) if w}
    kept = {r.page_id: r for r in spend_rows(pages).collect()}
    assert kept.keys() == {0, 1, 2} and kept[1].show_count == 5 and kept[2].cost == 0
