"""Parsers for the other landed API responses (``api_pages``).

One table holds every kind of response; each parser selects its ``kind``
(a pushed-down filter), parses the body once into a VARIANT and flattens
the elements it needs, keeping the arrival coordinates (``fetched_at``,
``page``, ``pos``, ``page_id``) that later merges order by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.functions.columns import parse_once

RETENTION_DAYS = ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "r15", "r30"]

_INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _usable(api: DataFrame, kind: str, code: str | None = None) -> DataFrame:
    """Pages of one kind with status 200 and a JSON body (and ``code``)."""
    df = api.filter((F.col("kind") == kind) & (F.col("http_status") == 200))
    df = parse_once(df, F.try_parse_json("body"), "_v").filter(F.col("_v").isNotNull())
    if code is not None:
        df = df.filter(F.try_variant_get("_v", "$.code", "string") == code)
    return df


def _vget(path: str, typ: str, v: str = "_v") -> Column:
    return F.try_variant_get(v, path, typ)


def is_json_integer(c: Column) -> Column:
    """True when a VARIANT value is a JSON integer (not text, not a fraction)."""
    return F.schema_of_variant(c).isin(*_INTEGER_VARIANTS)


def analytics_app_elements(api: DataFrame) -> DataFrame:
    """``appInfos`` elements: appkey, name and the page's key_id."""
    df = _usable(api, "analytics_apps")
    items = _vget("$.appInfos", "array<struct<appkey:string,name:string>>")
    return df.select(
        "key_id", "fetched_at", "page", "page_id", F.posexplode(items).alias("pos", "e")
    ).select(
        F.col("e.appkey").alias("appkey"),
        F.col("e.name").alias("name"),
        "key_id",
        "fetched_at",
        "page",
        "pos",
        "page_id",
    ).filter(F.col("appkey").isNotNull())


def retention_elements(api: DataFrame) -> DataFrame:
    """``retentionInfo`` elements: install count and nine retention rates.

    Rates are spread by position (r1..r7, r15, r30); a short array leaves
    the missing positions NULL.
    """
    df = _usable(api, "retention")
    items = _vget(
        "$.retentionInfo",
        "array<struct<date:string,totalInstallUser:bigint,retentionRate:array<double>>>",
    )
    e = df.select(
        "appkey", "fetched_at", "page_id", F.posexplode(items).alias("pos", "e")
    )
    return e.select(
        "appkey",
        F.try_to_date(F.col("e.date"), "yyyy-MM-dd").alias("stat_date"),
        F.col("e.totalInstallUser").alias("install"),
        *[
            F.get(F.col("e.retentionRate"), i).alias(name)
            for i, name in enumerate(RETENTION_DAYS)
        ],
        "fetched_at",
        "page_id",
        "pos",
    ).filter(F.col("stat_date").isNotNull() & F.col("appkey").isNotNull())


def duration_values(api: DataFrame) -> DataFrame:
    """Average session length per (appkey, req_date); integer averages only."""
    df = _usable(api, "duration")
    avg = _vget("$.average", "variant")
    return df.filter(is_json_integer(avg)).select(
        "appkey",
        F.col("req_date").alias("stat_date"),
        _vget("$.average", "bigint").alias("duration"),
        "fetched_at",
        "page_id",
    )


_ACTIVITY_FIELDS = ["activityUsers", "totalUsers", "launches", "newUsers"]


def activity_blocks(api: DataFrame) -> DataFrame:
    """``todayData`` and ``yesterdayData`` blocks as rows; incomplete blocks skipped."""
    df = _usable(api, "activity")
    block = "struct<date:string,{}>".format(",".join(f"{f}:bigint" for f in _ACTIVITY_FIELDS))
    blocks = F.array(_vget("$.todayData", block), _vget("$.yesterdayData", block))
    e = df.select("appkey", "fetched_at", "page_id", F.posexplode(blocks).alias("pos", "b"))
    out = e.select(
        "appkey",
        F.try_to_date(F.col("b.date"), "yyyy-MM-dd").alias("stat_date"),
        *[F.col(f"b.{f}").alias(f) for f in _ACTIVITY_FIELDS],
        "fetched_at",
        "page_id",
        "pos",
    )
    complete = F.col("stat_date").isNotNull()
    for f in _ACTIVITY_FIELDS:
        complete = complete & F.col(f).isNotNull()
    return out.filter(complete)


# Campaign fields and the JSON type each must have.
CAMPAIGN_STRING_FIELDS = [
    "campaign_id",
    "campaign_name",
    "campaign_status",
    "campaign_daily_budget_status",
    "user_balance_status",
    "product_type",
    "created_time",
    "show_status",
]
CAMPAIGN_OPTIONAL_FIELDS = ["campaign_type", "sync_flow_resource_searchad"]


def campaign_pages(api: DataFrame) -> DataFrame:
    """Usable campaign pages, also those with an empty list."""
    listed = _vget("$.data.data", "array<variant>").isNotNull()
    return _usable(api, "campaigns", code="200").filter(listed).select("page_id", "advertiser_id", "page")


def campaign_items(api: DataFrame) -> DataFrame:
    """Every ``data.data`` element of usable campaign pages, with ``valid``.

    An element is valid when every required field is present with the right
    JSON type (text, or an integer for ``today_daily_budget``) and each
    optional field is absent, null or text.
    """
    df = _usable(api, "campaigns", code="200")
    items = _vget("$.data.data", "array<variant>")
    e = df.select(
        "advertiser_id", "fetched_at", "page", "page_id", F.posexplode(items).alias("pos", "item")
    )

    def typ(name: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("item", f"$.{name}", "variant"))

    valid = is_json_integer(F.try_variant_get("item", "$.today_daily_budget", "variant"))
    for f in CAMPAIGN_STRING_FIELDS:
        valid = valid & (typ(f) == "STRING")
    for f in CAMPAIGN_OPTIONAL_FIELDS:
        t = typ(f)
        valid = valid & (t.isNull() | t.isin("STRING", "VOID"))
    return e.select(
        "advertiser_id",
        *[F.try_variant_get("item", f"$.{f}", "string").alias(f) for f in CAMPAIGN_STRING_FIELDS],
        F.try_variant_get("item", "$.today_daily_budget", "bigint").alias("today_daily_budget"),
        *[F.try_variant_get("item", f"$.{f}", "string").alias(f) for f in CAMPAIGN_OPTIONAL_FIELDS],
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "fetched_at",
        "page",
        "pos",
        "page_id",
    )


def _joined_values(struct_name: str) -> Column:
    vals = F.try_variant_get("item", f"$.{struct_name}.value", "array<string>")
    return F.coalesce(F.array_join(vals, ","), F.lit(""))


def audience_items(api: DataFrame) -> DataFrame:
    """Audience packages with targeting lists joined by commas."""
    df = _usable(api, "audiences", code="200")
    items = _vget("$.data.data", "array<variant>")
    e = df.select(
        "advertiser_id", "fetched_at", "page", "page_id", F.posexplode(items).alias("pos", "item")
    )
    return e.select(
        F.try_variant_get("item", "$.targeting_id", "bigint").alias("targeting_id"),
        "advertiser_id",
        F.try_variant_get("item", "$.targeting_name", "string").alias("targeting_name"),
        F.coalesce(
            F.try_variant_get("item", "$.targeting_description", "string"), F.lit("")
        ).alias("targeting_description"),
        F.try_variant_get("item", "$.targeting_type", "string").alias("targeting_type"),
        _joined_values("current_custom_location_struct").alias("country"),
        _joined_values("gender_struct").alias("gender"),
        _joined_values("age_struct").alias("age"),
        _joined_values("language_struct").alias("language"),
        "fetched_at",
        "page",
        "pos",
        "page_id",
    ).filter(F.col("targeting_id").isNotNull())


def placement_items(api: DataFrame) -> DataFrame:
    """Placements of an advertiser: size id as text, display name, raw JSON."""
    df = _usable(api, "placements", code="200")
    items = _vget("$.data.creative_size_info_list", "array<variant>")
    e = df.select(
        "advertiser_id", "fetched_at", "page", "page_id", F.posexplode(items).alias("pos", "item")
    )
    return e.select(
        F.try_variant_get("item", "$.creative_size_id", "string").alias("creative_size_id"),
        "advertiser_id",
        F.try_variant_get(
            "item", "$.creative_size_base_info.creative_size_name_dsp", "string"
        ).alias("creative_size_name"),
        F.to_json("item").alias("content"),
        "fetched_at",
        "page",
        "pos",
        "page_id",
    ).filter(F.col("creative_size_id").isNotNull())


def placement_details(api: DataFrame) -> DataFrame:
    """Detail documents per (creative_size_id, advertiser_id)."""
    df = _usable(api, "placement_detail", code="200")
    return df.select(
        "creative_size_id",
        "advertiser_id",
        F.to_json(_vget("$.data", "variant")).alias("detail"),
        "fetched_at",
        "page_id",
    ).filter(F.col("detail").isNotNull())


ASSET_FIELDS = [
    ("asset_name", "assets_name", "string"),
    ("asset_type", "asset_type", "string"),
    ("width", "width", "int"),
    ("height", "height", "int"),
    ("file_url", "file_url", "string"),
    ("file_format", "file_format", "string"),
    ("file_size", "file_size", "bigint"),
    ("video_play_duration", "video_play_duration", "bigint"),
    ("cover_url", "cover_url", "string"),
]


def asset_items(api: DataFrame) -> DataFrame:
    """Remote creative assets (``creative_asset_infos``) of an advertiser."""
    df = _usable(api, "assets", code="200")
    items = _vget("$.data.creative_asset_infos", "array<variant>")
    e = df.select(
        "advertiser_id", "fetched_at", "page", "page_id", F.posexplode(items).alias("pos", "item")
    )
    return e.select(
        F.try_variant_get("item", "$.file_hash_sha256", "string").alias("file_hash_sha256"),
        F.try_variant_get("item", "$.asset_id", "bigint").alias("remote_asset_id"),
        "advertiser_id",
        *[F.try_variant_get("item", f"$.{api_name}", typ).alias(ours) for api_name, ours, typ in ASSET_FIELDS],
        "fetched_at",
        "page",
        "pos",
        "page_id",
    ).filter(F.col("file_hash_sha256").isNotNull())


def catalog_page_totals(api: DataFrame, kinds: tuple[str, ...] = ("campaigns", "assets")) -> DataFrame:
    """Accepted catalog pages with their reported ``data.total``."""
    df = api.filter(F.col("kind").isin(*kinds) & (F.col("http_status") == 200))
    df = parse_once(df, F.try_parse_json("body"), "_v").filter(
        F.try_variant_get("_v", "$.code", "string") == "200"
    )
    return df.select(
        "kind", "advertiser_id", "page", _vget("$.data.total", "bigint").alias("total")
    )


def package_lookups(api: DataFrame) -> DataFrame:
    """Package lookups answered with ``ret.code`` 0: the app ids found."""
    df = api.filter((F.col("kind") == "package_lookup") & (F.col("http_status") == 200))
    df = parse_once(df, F.try_parse_json("body"), "_v").filter(_vget("$.ret.code", "bigint") == 0)
    return df.select(
        "package_name",
        "client_id",
        _vget("$.appids", "array<struct<key:string,value:string>>").alias("appids"),
        "fetched_at",
        "page_id",
    )
