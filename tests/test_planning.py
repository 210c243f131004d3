"""Ad planning against a brute-force reading of the ad JSON."""

import datetime as dt
import json
import os
import re

import pytest

import helpers
from conftest import data_dir
from spendwise.plans import operations


def _brute_plans(folder):
    apps = helpers.table(folder, "ad_apps")
    products = {}
    for a in apps:
        for p in a["products"] or []:
            k = (a["app_id"], p["advertiser_id"])
            products[k] = min(products.get(k, p["product_id"]), p["product_id"])
    out = {}
    for r in helpers.table(folder, "ad_requests"):
        if r["campaign_id"] is not None:
            continue
        try:
            ad = json.loads(r["create_params"])
        except ValueError:
            continue
        if not isinstance(ad, dict):
            continue
        budget = ad.get("budget")
        budget = budget if isinstance(budget, str) else (None if budget is None else json.dumps(budget))
        if budget is None or not re.fullmatch(r"[0-9]+", budget) or int(budget) <= 0:
            continue
        dates = ad.get("promotion_date") or []
        begin = dt.date.fromisoformat(dates[0]) if len(dates) > 0 else dt.date(2025, 6, 1)
        end = dt.date.fromisoformat(dates[1]) if len(dates) > 1 else None
        app = ad.get("app")
        pid = products.get((app, r["advertiser_id"]))
        try:
            bid = float(ad.get("bid"))
        except (TypeError, ValueError):
            bid = None
        out[r["id"]] = (app, pid or f"C{app}", pid is None, begin, end, int(budget), bid)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_ad_groups_brute_force(spark, scale):
    folder = os.path.join(data_dir(), scale)
    want = _brute_plans(folder)
    got = {r.id: (r.app, r.product_id, r.create_product, r.begin_date, r.end_date, r.budget, r.bid)
           for r in operations.plan_ad_groups(spark, folder).collect()}
    assert got == want


def test_pending_requests_take_first_eight(spark, sf001):
    got = operations.pending_ad_requests(spark, sf001).collect()
    assert len({r.request_id for r in got}) <= 8
    reqs = helpers.table(sf001, "ad_requests")
    first = {}
    for r in reqs:
        if r["campaign_id"] is None:
            first[r["request_id"]] = min(first.get(r["request_id"], r["create_time"]), r["create_time"])
    top = sorted(first, key=lambda k: (first[k], k))[:8]
    assert {r.request_id for r in got} <= set(top)


def _brute_creatives(folder, planned):
    links = {}
    for a in helpers.table(folder, "local_assets"):
        for link in a["links"] or []:
            k = (a["file_hash_sha256"], link["advertiser_id"])
            links[k] = min(links.get(k, link["remote_asset_id"]), link["remote_asset_id"])
    out = set()
    for r in helpers.table(folder, "ad_requests"):
        if r["id"] not in planned:
            continue
        kept = 0
        for c in json.loads(r["create_params"]).get("creatives") or []:
            ids = {k: [links.get((a["file_hash_sha256"], r["advertiser_id"])) for a in c.get(k) or []] for k in ("icons", "videos", "images")}
            if None in ids["icons"][:1] + ids["videos"][:1]:
                continue
            images = tuple(i for i in ids["images"] if i is not None)
            first = [(ids[k] or [None])[0] for k in ("icons", "videos")]
            out.add((r["id"], f"{c['creative_name']}-{kept}", c["size"].replace("x", "*"), c.get("text"), *first, images))
            kept += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_creatives_brute_force(spark, scale):
    folder = os.path.join(data_dir(), scale)
    want = _brute_creatives(folder, _brute_plans(folder))
    got = operations.plan_creatives(spark, folder).collect()
    assert want and len(got) == len(want)
    assert {(r.id, r.creative_name, r.size, r.text, r.icon_id, r.video_id, tuple(r.image_ids)) for r in got} == want
