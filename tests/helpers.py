"""Brute-force readers of landed pages, used as independent checks."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import duckdb

PLAIN = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")

ID_FIELDS = ["advertiser_id", "adgroup_id", "adgroup_name", "campaign_id", "campaign_name",
             "package_name", "stat_datetime", "ad_position_id", "country"]
COUNTS = ["show_count", "click_count", "download_count", "install_count", "active_count_normalized",
          "register_count", "retain_count_normalized", "three_day_retain_count", "subscribe_count",
          "seven_day_retain_count"]
MONEY = ["cost", "cpc", "thousand_show_cost", "download_cost", "install_cost", "active_cost_normalized",
         "register_cost", "retain_cost_normalized", "three_day_retain_cost", "subscribe_cost",
         "seven_day_retain_cost", "publisher_real_price_one_day", "attribution_income_iaa",
         "attribution_income_iap_normalized"] + [f"ad_income_{d}_day_ltv_hms" for d in
                                                 ("one", "two", "three", "seven", "fifteen", "thirty")]
ROI = [f"ad_income_{d}_day_roi" for d in ("one", "two", "three", "seven", "fifteen", "thirty")]


def ours(name: str) -> str:
    if name == "attribution_income_iap_normalized":
        return name
    return name[: -len("_normalized")] if name.endswith("_normalized") else name


def table(path: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM '{path}/{name}.parquet'")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def money(v) -> Decimal:
    if isinstance(v, str) and PLAIN.match(v):
        return Decimal(v).quantize(Decimal("0.000001"))
    return Decimal("0").quantize(Decimal("0.000001"))


def ratio(v) -> float:
    return float(v) if isinstance(v, str) and PLAIN.match(v) else 0.0


def spend_reason(p: dict) -> str | None:
    if p["http_status"] != 200:
        return "http"
    try:
        d = json.loads(p["body"]) if p["body"] is not None else None
    except ValueError:
        d = None
    if not isinstance(d, dict):
        return "json"
    if d.get("code") != "0" or d.get("data") is None:
        return "code"
    rows = d["data"].get("list")
    if not isinstance(rows, list):
        return "field"
    for r in rows:
        for f in ID_FIELDS + COUNTS + MONEY + ROI:
            if f != "country" and r.get(f) is None:
                return "field"
    return None


def spend_rows(pages: list[dict]) -> list[dict]:
    """Rows of usable pages with arrival coordinates; page copies once."""
    seen = set()
    out = []
    for p in pages:
        if p["page_id"] in seen or spend_reason(p) is not None:
            continue
        seen.add(p["page_id"])
        for pos, r in enumerate(json.loads(p["body"])["data"]["list"]):
            row = {
                "advertiser_id": p["advertiser_id"],
                "adgroup_id": r["adgroup_id"],
                "adgroup_name": r["adgroup_name"],
                "campaign_id": r["campaign_id"],
                "campaign_name": r["campaign_name"],
                "package_name": r["package_name"],
                "ad_position_id": r["ad_position_id"],
                "country": r.get("country"),
                "stat_date": dt.datetime.strptime(r["stat_datetime"][:8], "%Y%m%d").date(),
            }
            for f in COUNTS:
                row[ours(f)] = int(r[f])
            for f in MONEY:
                row[ours(f)] = money(r[f])
            for f in ROI:
                row[ours(f)] = ratio(r[f])
            row["_arr"] = (p["fetched_at"], p["page"], pos, p["page_id"])
            out.append(row)
    return out


METRICS = [ours(f) for f in COUNTS + MONEY + ROI]
KEY = ["advertiser_id", "adgroup_id", "stat_date", "country", "ad_position_id"]


def spend_facts(pages: list[dict]) -> dict[tuple, dict]:
    facts: dict[tuple, list[dict]] = {}
    for r in spend_rows(pages):
        if all(r[m] == 0 for m in METRICS):
            continue
        facts.setdefault(tuple(r[k] for k in KEY), []).append(r)
    out = {}
    for k, rs in facts.items():
        first = min(rs, key=lambda r: r["_arr"])
        last = max(rs, key=lambda r: r["_arr"])
        row = {c: first[c] for c in ["advertiser_id", "adgroup_id", "adgroup_name", "campaign_id",
                                     "campaign_name", "package_name", "ad_position_id", "country",
                                     "stat_date"]}
        row.update({m: last[m] for m in METRICS})
        out[k] = row
    return out
