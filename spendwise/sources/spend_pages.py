"""Parser for landed pages of the ad-buying (spend) report.

A page body is ``{code, message, data: {page_info, list: [row]}}`` and a
row carries 45 fields: eight identifiers, the stat day, ten integer counts
and 26 money/ratio values written as text. A page is usable only when its
HTTP status is 200, its body is JSON with code ``"0"`` and every row has
every field except ``country``; otherwise the whole page is rejected.

Bodies are parsed once with ``from_json`` into text fields; a malformed
body costs one parse and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.functions.columns import count, money, parse_report_pages, ratio, yyyymmdd_date

# Identifier fields of a report row, in the report's order.
ID_FIELDS = [
    "advertiser_id",
    "adgroup_id",
    "adgroup_name",
    "campaign_id",
    "campaign_name",
    "package_name",
    "stat_datetime",
    "ad_position_id",
    "country",
]

# The ten integer counts as the API names them, and our column names.
COUNT_FIELDS = [
    ("show_count", "show_count"),
    ("click_count", "click_count"),
    ("download_count", "download_count"),
    ("install_count", "install_count"),
    ("active_count_normalized", "active_count"),
    ("register_count", "register_count"),
    ("retain_count_normalized", "retain_count"),
    ("three_day_retain_count", "three_day_retain_count"),
    ("subscribe_count", "subscribe_count"),
    ("seven_day_retain_count", "seven_day_retain_count"),
]

# The eleven costs and nine revenues (money text), API name -> our name.
# Only attribution_income_iap_normalized keeps its suffix.
MONEY_FIELDS = [
    ("cost", "cost"),
    ("cpc", "cpc"),
    ("thousand_show_cost", "thousand_show_cost"),
    ("download_cost", "download_cost"),
    ("install_cost", "install_cost"),
    ("active_cost_normalized", "active_cost"),
    ("register_cost", "register_cost"),
    ("retain_cost_normalized", "retain_cost"),
    ("three_day_retain_cost", "three_day_retain_cost"),
    ("subscribe_cost", "subscribe_cost"),
    ("seven_day_retain_cost", "seven_day_retain_cost"),
    ("publisher_real_price_one_day", "publisher_real_price_one_day"),
    ("attribution_income_iaa", "attribution_income_iaa"),
    ("attribution_income_iap_normalized", "attribution_income_iap_normalized"),
    ("ad_income_one_day_ltv_hms", "ad_income_one_day_ltv_hms"),
    ("ad_income_two_day_ltv_hms", "ad_income_two_day_ltv_hms"),
    ("ad_income_three_day_ltv_hms", "ad_income_three_day_ltv_hms"),
    ("ad_income_seven_day_ltv_hms", "ad_income_seven_day_ltv_hms"),
    ("ad_income_fifteen_day_ltv_hms", "ad_income_fifteen_day_ltv_hms"),
    ("ad_income_thirty_day_ltv_hms", "ad_income_thirty_day_ltv_hms"),
]

# The six return-on-investment ratios (text).
RATIO_FIELDS = [
    (f"ad_income_{d}_day_roi", f"ad_income_{d}_day_roi")
    for d in ("one", "two", "three", "seven", "fifteen", "thirty")
]

KEY = ["advertiser_id", "adgroup_id", "stat_date", "country", "ad_position_id"]
IDENTITY_COLUMNS = [
    "advertiser_id",
    "adgroup_id",
    "adgroup_name",
    "campaign_id",
    "campaign_name",
    "package_name",
    "ad_position_id",
    "country",
    "stat_date",
]
COUNT_COLUMNS = [ours for _, ours in COUNT_FIELDS]
MONEY_COLUMNS = [ours for _, ours in MONEY_FIELDS]
RATIO_COLUMNS = [ours for _, ours in RATIO_FIELDS]
METRIC_COLUMNS = COUNT_COLUMNS + MONEY_COLUMNS + RATIO_COLUMNS
FACT_COLUMNS = IDENTITY_COLUMNS + METRIC_COLUMNS

# Every row field is read as text: the JSON parser then never fails on a
# type, counts are converted afterwards, and money keeps its exact digits.
_ROW_TYPE = "struct<{}>".format(
    ",".join(f"{f}:string" for f in ID_FIELDS + [api for api, _ in COUNT_FIELDS + MONEY_FIELDS + RATIO_FIELDS])
)
_REQUIRED = [f for f in ID_FIELDS if f != "country"] + [
    api for api, _ in COUNT_FIELDS + MONEY_FIELDS + RATIO_FIELDS
]
_COUNTS = {api for api, _ in COUNT_FIELDS}


def classify_spend_pages(pages: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for a usable page) and the parsed ``rows`` array.

    The reason is the first that applies: ``http`` (status not 200),
    ``json`` (NULL or invalid body), ``code`` (code not "0" or no data),
    ``field`` (a row lacks a required field, or a count is not an integer).
    """
    return parse_report_pages(pages, _ROW_TYPE, _all_present)


def _all_present(r: Column) -> Column:
    cond = None
    for f in _REQUIRED:
        c = r[f].isNotNull()
        if f in _COUNTS:
            c = count(r[f]).isNotNull()
        cond = c if cond is None else (cond & c)
    return cond


def spend_page_rejects(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Quarantine list: one row per distinct rejected page with its reason.

    ``classified`` may pass pages already run through
    :func:`classify_spend_pages`, so a job parses each body once.
    """
    c = classified if classified is not None else classify_spend_pages(pages)
    return (
        c.filter(F.col("reason").isNotNull())
        .select("page_id", "advertiser_id", "range_start", "fetched_at", "reason")
        .dropDuplicates(["page_id"])
    )


def spend_rows(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed report rows of usable pages, idle rows included.

    Each row keeps its arrival coordinates (``page_id``, ``fetched_at``,
    ``page``, ``pos``) so later merges can order restatements. A page that
    was landed twice yields its rows twice; merges treat such copies as one
    arrival because their coordinates are equal.
    """
    c = classified if classified is not None else classify_spend_pages(pages)
    ok = c.filter(F.col("reason").isNull())
    exploded = ok.select(
        F.col("advertiser_id").alias("_page_advertiser_id"),
        "page_id",
        "fetched_at",
        "page",
        F.posexplode("rows").alias("pos", "r"),
    )
    cols = [
        F.col("_page_advertiser_id").alias("advertiser_id"),
        F.col("r.adgroup_id").alias("adgroup_id"),
        F.col("r.adgroup_name").alias("adgroup_name"),
        F.col("r.campaign_id").alias("campaign_id"),
        F.col("r.campaign_name").alias("campaign_name"),
        F.col("r.package_name").alias("package_name"),
        F.col("r.ad_position_id").alias("ad_position_id"),
        F.col("r.country").alias("country"),
        yyyymmdd_date(F.col("r.stat_datetime")).alias("stat_date"),
    ]
    cols += [count(F.col(f"r.{api}")).alias(ours) for api, ours in COUNT_FIELDS]
    cols += [money(F.col(f"r.{api}")).alias(ours) for api, ours in MONEY_FIELDS]
    cols += [ratio(F.col(f"r.{api}")).alias(ours) for api, ours in RATIO_FIELDS]
    cols += ["page_id", "fetched_at", "page", "pos"]
    return exploded.select(*cols)


def is_idle(metrics: list[str] = METRIC_COLUMNS) -> Column:
    """True when every metric of a spend row is zero."""
    cond = None
    for m in metrics:
        c = F.col(m) == 0
        cond = c if cond is None else (cond & c)
    return cond
