"""Today's spend as it was known at a time, against facts rebuilt for each time."""

import datetime as dt
import math
from collections import defaultdict

import pytest

import helpers
from spendwise.plans import ingest, intraday, operations

DAY = dt.date(2025, 6, 1)


def facts_by_time(folder, minutes):
    """Today's facts from the pages fetched until each step of the day."""
    pages = [p for p in helpers.table(folder, "spend_pages")]
    rows = [r for r in helpers.spend_rows(pages) if r["stat_date"] == DAY and any(r[m] != 0 for m in helpers.METRICS)]
    for step in range(1, 630 // minutes + 1):
        time = dt.datetime(2025, 6, 1) + dt.timedelta(minutes=step * minutes)
        keyed = defaultdict(list)
        for r in rows:
            if r["_arr"][0] <= time:
                keyed[tuple(r[k] for k in helpers.KEY)].append(r)
        yield time, [(min(v, key=lambda r: r["_arr"]), max(v, key=lambda r: r["_arr"])) for v in keyed.values()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_intraday_points(spark, data, scale):
    folder = data(scale)
    want = {(p["advertiser_id"], p["package_name"], p["time"]): (p["cost"], p["iaa"]) for p in helpers.table(folder, "intraday_spend")}
    for time, facts in facts_by_time(folder, 30):
        sums = defaultdict(lambda: [0, 0])
        for first, last in facts:
            total = sums[first["advertiser_id"], first["package_name"], time]
            total[0] += last["cost"]
            total[1] += last["attribution_income_iaa"]
        want |= {k: tuple(v) for k, v in sums.items()}
    rows = intraday.intraday_refresh(spark, folder).collect()
    assert {(r.advertiser_id, r.package_name, r.time): (r.cost, r.iaa) for r in rows} == want and len(rows) == len(want)


def test_pace_scales_with_earlier_days(spark):
    from spendwise.operators.known_at import pace

    # Made-up points: two comparable days, one without an end and one of another pair.
    at = lambda day, hour, minute=0: dt.datetime(2025, 5, day, hour, minute)
    rows = [("a", "p", at(1, 9), 10, 1), ("a", "p", at(1, 23, 30), 30, 2), ("a", "p", at(2, 9), 20, 0), ("a", "p", at(2, 23, 30), 30, 4),
            ("a", "p", at(3, 9), 99, 9), ("b", "p", at(1, 9), 5, 5), ("a", "p", at(4, 8), 1, 1), ("a", "p", at(4, 9), 6, 3), ("c", "p", at(4, 9), 7, 7)]
    points = spark.createDataFrame(rows, "advertiser_id string, package_name string, time timestamp_ntz, cost int, iaa int")
    points = points.selectExpr("advertiser_id", "package_name", "time", "cast(cost as decimal(18,6)) cost", "cast(iaa as decimal(18,6)) iaa")
    got = {r.advertiser_id: (r.days, r.usual_cost, r.forecast_cost, r.forecast_iaa) for r in pace(points, dt.date(2025, 5, 4)).collect()}
    assert got == {"a": (2, 15.0, 12.0, 18.0), "c": (0, None, None, None)}
