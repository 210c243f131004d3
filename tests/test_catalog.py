"""Catalog reconciliation on small made-up tables."""

import datetime as dt

from spendwise.operators import catalog

KEYS = "appkey string, name string, package_name string, key_id bigint"


def test_bind_analytics_keys(spark):
    keys = spark.createDataFrame(
        [("b", "B", "p", 1), ("a", "A", "p", 1), ("k", "K", None, 2), ("z", "Z", "q", 3)], KEYS
    )
    pkg = spark.createDataFrame([("p",)], "package_name string")
    # known appkey: it gets the package
    got = {r.appkey: r.package_name for r in catalog.bind_analytics_keys(keys, pkg, "k").collect()}
    assert got == {"a": "p", "b": "p", "k": "p", "z": "q"}
    # unknown appkey: the lowest appkey of the package is re-keyed
    got = {r.appkey: r.package_name for r in catalog.bind_analytics_keys(keys, pkg, "new").collect()}
    assert got == {"new": "p", "b": "p", "k": None, "z": "q"}
    # app without package: nothing changes
    none = spark.createDataFrame([(None,)], "package_name string")
    same = sorted(tuple(r) for r in catalog.bind_analytics_keys(keys, none, "new").collect())
    assert same == sorted(tuple(r) for r in keys.collect())


def test_package_lookup_outcomes(spark):
    lookups = spark.createDataFrame(
        [
            ("p1", "c1", [("C", "111")], dt.datetime(2025, 6, 1, 1), 1),
            ("p1", "c1", [], dt.datetime(2025, 6, 1, 2), 2),
            ("p2", "c1", [("C", "222"), ("C", "333")], dt.datetime(2025, 6, 1, 1), 3),
        ],
        "package_name string, client_id string, appids array<struct<key:string,value:string>>, fetched_at timestamp_ntz, page_id bigint",
    )
    got = {(r.package_name, r.client_id): (r.outcome, r.app_id) for r in catalog.apply_package_lookups(lookups).collect()}
    assert got == {("p1", "c1"): ("miss", None), ("p2", "c1"): ("bound", "222")}


def test_reassign_advertisers(spark):
    adv = spark.createDataFrame([("1", None, 1), ("2", None, 2), ("3", None, None), ("4", None, 1)],
                                "advertiser_id string, remark string, owner_uid bigint")
    got = {r.advertiser_id: r.owner_uid for r in catalog.reassign_advertisers(adv, 1, ["2", "3", "9"]).collect()}
    assert got == {"1": None, "2": 1, "3": 1, "4": None}


def test_search_assets_literal_text(spark):
    # made-up library rows; '%' must match literally
    assets = spark.createDataFrame(
        [(1, "100%_Merge.png", "h1", "image", "png", 720, 1280, "u", "/p"),
         (2, "Merge.png", "h2", "image", "png", 720, 1280, "u", None),
         (3, "merge.png", "h3", "image", "png", 720, 1280, "u", "/p"),
         (4, "100x_Merge.jpg", "h4", "image", "jpg", 1080, 1920, "u", "/p")],
        "id bigint, assets_name string, file_hash_sha256 string, asset_type string, file_format string, width int, height int, file_url string, local_path string",
    )
    got = [r.id for r in catalog.search_assets(assets, "%_Merge", ["png", "jpg"], ["720x1280", "1080x1920"]).collect()]
    assert got == [1]
    assert catalog.search_assets(assets, "Merge", [], ["720x1280"]).count() == 0
