"""Page ingestion against brute-force Python readers, and replay safety."""

import json
import os

import pytest
from pyspark.sql import functions as F

import helpers
from conftest import data_dir, rows_of
from spendwise.operators import ingest, rollups
from spendwise.plans import ingest as jobs
from spendwise.sinks.store import Store
from spendwise.sources import spend_pages as sp
from spendwise.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spend_facts_match_brute_force(spark, scale):
    folder = os.path.join(data_dir(), scale)
    expected = helpers.spend_facts(helpers.table(folder, "spend_pages"))
    got = jobs.spend_ingest(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[tuple(r[k] for k in helpers.KEY)]
        for c, v in e.items():
            assert r[c] == v, (c, r[c], v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spend_rejects_match_brute_force(spark, scale):
    folder = os.path.join(data_dir(), scale)
    pages = helpers.table(folder, "spend_pages")
    want = {}
    for p in pages:
        reason = helpers.spend_reason(p)
        if reason is not None:
            want[p["page_id"]] = reason
    got = {r["page_id"]: r["reason"] for r in jobs.spend_page_rejects(spark, folder).collect()}
    assert got == want


def test_replayed_pages_change_nothing(spark, sf0001):
    pages = read_table(spark, sf0001, "spend_pages")
    store = Store.fresh(spark, "replay")
    once = rows_of(jobs.ingest_spend_pages(store, pages).select(*sp.FACT_COLUMNS))
    twice = rows_of(jobs.ingest_spend_pages(store, pages).select(*sp.FACT_COLUMNS))
    assert once == twice


def test_split_ingest_equals_whole(spark, sf0001):
    pages = read_table(spark, sf0001, "spend_pages")
    whole = rows_of(ingest.spend_facts(pages).select(*sp.FACT_COLUMNS))
    store = Store.fresh(spark, "split")
    for part in (pages.filter(F.col("page_id") % 3 == 2), pages.filter(F.col("page_id") % 3 != 2)):
        facts = jobs.ingest_spend_pages(store, part)
    assert rows_of(facts.select(*sp.FACT_COLUMNS)) == whole


def test_odd_pages_are_handled(spark):
    # made-up pages: a good one, a duplicate copy, truncated JSON, missing cost,
    # junk money and an absent country
    good_row = {f: "1" for f in helpers.MONEY + helpers.ROI}
    good_row.update({f: 1 for f in helpers.COUNTS})
    good_row.update(advertiser_id="9", adgroup_id="g", adgroup_name="n", campaign_id="c",
                    campaign_name="cn", package_name="p", stat_datetime="20250601000000",
                    ad_position_id="1")
    junk = dict(good_row, cost="1,024.50", adgroup_id="g2")
    missing = {k: v for k, v in good_row.items() if k != "cost"}
    body = lambda rows: json.dumps({"code": "0", "data": {"page_info": {}, "list": rows}})
    rows = [
        (1, "9", 1, "2025-06-01 01:00:00", 200, body([good_row, junk])),
        (1, "9", 1, "2025-06-01 01:00:00", 200, body([good_row, junk])),
        (2, "9", 1, "2025-06-01 02:00:00", 200, body([good_row])[:40]),
        (3, "9", 1, "2025-06-01 03:00:00", 200, body([missing])),
        (4, "9", 1, "2025-06-01 04:00:00", 502, None),
        (5, "9", 1, "2025-06-01 05:00:00", 200, json.dumps({"code": "40001", "message": "x"})),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, advertiser_id string, page int, fetched_at string, http_status int, body string")
    df = df.select("page_id", "advertiser_id", F.lit(None).cast("date").alias("range_start"),
                   "page", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "http_status", "body")
    rejects = {r["page_id"]: r["reason"] for r in sp.spend_page_rejects(df).collect()}
    assert rejects == {2: "json", 3: "field", 4: "http", 5: "code"}
    facts = {r["adgroup_id"]: r for r in ingest.spend_facts(df).collect()}
    assert set(facts) == {"g", "g2"}
    assert facts["g2"]["cost"] == 0 and facts["g"]["country"] is None
    audit = ingest.spend_arrival_audit(df).collect()
    assert audit == []


def test_spend_rollup_subtotals(spark, sf0001):
    facts = ingest.spend_facts(read_table(spark, sf0001, "spend_pages"))
    roll = rollups.spend_rollup(facts)
    key = ["advertiser_id", "package_name", "stat_date"]
    detail = facts.groupBy(*key).agg(F.sum("cost").alias("c"), F.sum("active_count").alias("a"))
    alls = roll.filter(F.col("country") == "ALL").join(detail, key)
    assert alls.filter((F.col("cost") != F.col("c")) | (F.col("active") != F.col("a"))).count() == 0
    assert roll.filter((F.col("cost") == 0) & (F.col("active") == 0) & (F.col("iaa") == 0)).count() == 0
    assert roll.groupBy(*key, "country").count().filter("count > 1").count() == 0


def test_earnings_facts_brute_force(spark, sf0001):
    from decimal import Decimal
    pages = helpers.table(sf0001, "earnings_pages")
    facts = {}
    for p in pages:
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            d = json.loads(p["body"])
        except ValueError:
            continue
        if d.get("code") != "0" or d.get("data") is None:
            continue
        rows = d["data"].get("list") or []
        if any(len(r) < 15 or any(v is None for v in r.values()) for r in rows):
            continue
        for pos, r in enumerate(rows):
            k = (r["app_id"], r["stat_datetime"][:8], r["placement_id"])
            facts.setdefault(k, []).append(((p["fetched_at"], p["page"], pos, p["page_id"]), r))
    got = {(r["app_id"], r["stat_date"].strftime("%Y%m%d"), r["placement_id"]): r
           for r in jobs.earnings_ingest(spark, sf0001).collect()}
    assert set(got) == set(facts)
    for k, arr in facts.items():
        last = max(arr, key=lambda x: x[0])[1]
        first = min(arr, key=lambda x: x[0])[1]
        g = got[k]
        assert g["earnings"] == Decimal(str(last["earnings"])).quantize(Decimal("0.000001"))
        assert g["show_count"] == last["show_count"] and g["app_name"] == first["app_name"]
