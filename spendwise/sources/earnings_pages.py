"""Parser for landed pages of the monetization (earnings) report.

A body is ``{code, message, data: {page_info, list: [row]}}``; a row is one
app, placement and country for one day, with numbers as JSON numbers. A
page is usable when its status is 200, its body is JSON with code ``"0"``
and every row has every field; otherwise the whole page is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.functions.columns import count, parse_report_pages, yyyymmdd_date

STRING_FIELDS = [
    "app_id",
    "app_name",
    "placement_id",
    "placement_name",
    "ad_type",
    "country",
    "stat_datetime",
]
COUNT_FIELDS = [
    "reached_ad_requests",
    "matched_reached_ad_requests",
    "show_count",
    "click_count",
]
RATE_FIELDS = ["click_through_rate", "ad_requests_match_rate", "ad_requests_show_rate"]

KEY = ["app_id", "stat_date", "placement_id"]
LATEST_COLUMNS = ["earnings", *COUNT_FIELDS, *RATE_FIELDS]
EARLIEST_COLUMNS = ["id", "app_name", "placement_name", "ad_type"]
FACT_COLUMNS = [
    "id",
    "app_id",
    "app_name",
    "placement_id",
    "placement_name",
    "ad_type",
    "stat_date",
    *LATEST_COLUMNS,
]

# Fields are read as text so the parser never fails on a type; numbers
# are converted afterwards (earnings exactly, as written).
_ROW_TYPE = "struct<{}>".format(
    ",".join(f"{f}:string" for f in STRING_FIELDS + ["earnings"] + COUNT_FIELDS + RATE_FIELDS)
)
_REQUIRED = STRING_FIELDS + ["earnings"] + COUNT_FIELDS + RATE_FIELDS


def classify_earnings_pages(pages: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when usable) and the parsed ``rows`` array."""
    def complete(r):
        cond = None
        for f in _REQUIRED:
            c = r[f].isNotNull()
            if f in COUNT_FIELDS:
                c = count(r[f]).isNotNull()
            elif f == "earnings" or f in RATE_FIELDS:
                c = r[f].try_cast("double").isNotNull()
            cond = c if cond is None else cond & c
        return cond

    return parse_report_pages(pages, _ROW_TYPE, complete)


def earnings_page_rejects(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Quarantine list: one row per rejected page with its reason."""
    c = classified if classified is not None else classify_earnings_pages(pages)
    return (
        c.filter(F.col("reason").isNotNull())
        .select("page_id", "client_id", "stat_date", "fetched_at", "reason")
        .dropDuplicates(["page_id"])
    )


def earnings_rows(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed rows of usable pages with their arrival coordinates."""
    c = classified if classified is not None else classify_earnings_pages(pages)
    ok = c.filter(F.col("reason").isNull())
    exploded = ok.select(
        "page_id",
        "client_id",
        "fetched_at",
        "page",
        F.posexplode("rows").alias("pos", "r"),
    )
    return exploded.select(
        F.concat_ws("-", "r.app_id", "r.stat_datetime", "r.placement_id").alias("id"),
        *[F.col(f"r.{f}").alias(f) for f in STRING_FIELDS if f != "stat_datetime"],
        yyyymmdd_date(F.col("r.stat_datetime")).alias("stat_date"),
        F.col("r.earnings").try_cast("decimal(18,6)").alias("earnings"),
        *[count(F.col(f"r.{f}")).alias(f) for f in COUNT_FIELDS],
        *[F.col(f"r.{f}").cast("double").alias(f) for f in RATE_FIELDS],
        "client_id",
        "page_id",
        "fetched_at",
        "page",
        "pos",
    )
