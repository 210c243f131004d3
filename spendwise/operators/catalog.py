"""Catalog tables rebuilt from landed pages, and their reconciliation.

Apps, analytics apps, campaigns, audiences, placements and creative assets
are merged from API pages with the same order-free ``keep_latest`` merge as
the facts; lookups and bindings are semi/anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.operators.tables import keep_latest, number_rows, update_by_key, with_arrival
from spendwise.sources import api_pages as ap

# ---------------------------------------------------------------- sync


def analytics_app_sync(api: DataFrame, analytics_apps: DataFrame) -> DataFrame:
    """Merges landed analytics app lists into the analytics app table.

    A listed appkey takes the name of its latest listing; a known appkey
    keeps its package and key id; a new appkey is added with its key id
    and no package. Unlisted appkeys stay as they are.
    """
    listed = keep_latest(with_arrival(ap.analytics_app_elements(api)), ["appkey"], ["name", "key_id"])
    merged = analytics_apps.join(
        listed.select("appkey", F.col("name").alias("_name"), F.col("key_id").alias("_key_id")),
        "appkey",
        "full",
    )
    return merged.select(
        "appkey",
        F.coalesce("_name", "name").alias("name"),
        "package_name",
        F.when(F.col("key_id").isNotNull() | F.col("_name").isNull(), F.col("key_id"))
        .otherwise(F.col("_key_id"))
        .alias("key_id"),
    )


CAMPAIGN_LATEST = [
    "campaign_name",
    "campaign_status",
    "campaign_daily_budget_status",
    "user_balance_status",
    "show_status",
    "today_daily_budget",
]
CAMPAIGN_EARLIEST = [
    "advertiser_id",
    "product_type",
    "created_time",
    "campaign_type",
    "sync_flow_resource_searchad",
]
CAMPAIGN_COLUMNS = [
    "campaign_id",
    "advertiser_id",
    "campaign_name",
    "campaign_status",
    "campaign_daily_budget_status",
    "user_balance_status",
    "product_type",
    "today_daily_budget",
    "created_time",
    "show_status",
    "campaign_type",
    "sync_flow_resource_searchad",
]


def campaign_table(api: DataFrame) -> DataFrame:
    """Campaigns with statuses and daily budgets; malformed items skipped.

    Name, the four statuses and the budget come from the latest listing of
    a campaign, the other columns from the earliest.
    """
    items = ap.campaign_items(api).filter("valid")
    merged = keep_latest(with_arrival(items), ["campaign_id"], CAMPAIGN_LATEST, CAMPAIGN_EARLIEST)
    return merged.select(*CAMPAIGN_COLUMNS)


def skipped_campaign_items(api: DataFrame) -> DataFrame:
    """Per landed campaign page, how many items were skipped as malformed."""
    bad = ap.campaign_items(api).filter(~F.col("valid")).groupBy("page_id").agg(F.count(F.lit(1)).alias("skipped"))
    pages = ap.campaign_pages(api).join(bad, "page_id", "left")
    return pages.select("page_id", "advertiser_id", "page", F.coalesce("skipped", F.lit(0)).alias("skipped"))


AUDIENCE_COLUMNS = [
    "targeting_name",
    "targeting_description",
    "targeting_type",
    "country",
    "gender",
    "age",
    "language",
]


def audience_table(api: DataFrame, advertiser_id: str | None = None) -> DataFrame:
    """Audience packages: the latest listing supplies every column but the
    advertiser, which stays the earliest one's. ``advertiser_id`` narrows
    the result to one advertiser's packages."""
    merged = keep_latest(
        with_arrival(ap.audience_items(api)), ["targeting_id"], AUDIENCE_COLUMNS, ["advertiser_id"]
    )
    if advertiser_id is not None:
        merged = merged.filter(F.col("advertiser_id") == advertiser_id)
    return merged.select("targeting_id", "advertiser_id", *AUDIENCE_COLUMNS)


PLACEMENT_KEY = ["creative_size_id", "advertiser_id"]


def placement_table(api: DataFrame) -> DataFrame:
    """Advertisers' placements with their detail documents attached.

    The latest listing of a placement supplies its name and content; the
    earliest detail response fills ``detail`` (an existing detail is never
    replaced).
    """
    merged = keep_latest(
        with_arrival(ap.placement_items(api)), PLACEMENT_KEY, ["creative_size_name", "content"]
    ).drop("_first", "_last")
    return attach_placement_detail(merged, ap.placement_details(api))


def attach_placement_detail(placements: DataFrame, details: DataFrame) -> DataFrame:
    """Fills a NULL ``detail`` from the earliest detail response of the placement."""
    first = details.groupBy(*PLACEMENT_KEY).agg(
        F.min_by("detail", F.struct("fetched_at", "page_id")).alias("_detail")
    )
    base = placements if "detail" in placements.columns else placements.withColumn(
        "detail", F.lit(None).cast("string")
    )
    out = base.join(first, PLACEMENT_KEY, "left")
    return out.select(
        *PLACEMENT_KEY,
        "creative_size_name",
        "content",
        F.coalesce("detail", "_detail").alias("detail"),
    )


def important_placements(placements: DataFrame, names: DataFrame) -> DataFrame:
    """Placements whose display name is on the allow-list (exact match)."""
    return placements.join(
        names.select(F.col("name").alias("creative_size_name")).distinct(),
        "creative_size_name",
        "left_semi",
    ).select(*PLACEMENT_KEY, "creative_size_name", "content", "detail")


ASSET_ATTRIBUTES = [ours for _, ours, _ in ap.ASSET_FIELDS]
ASSET_COLUMNS = ["file_hash_sha256", "id", *ASSET_ATTRIBUTES, "links"]


def asset_sync(api: DataFrame, local_assets: DataFrame) -> DataFrame:
    """Merges landed creative asset pages into the asset library.

    One asset per file hash. A known hash keeps its id and attributes; a
    new hash takes the attributes of its earliest listing and a new id
    after the largest stored one (numbered in order of first listing).
    ``links`` becomes the distinct (remote id, advertiser) pairs of the
    stored links and every listing.
    """
    items = with_arrival(ap.asset_items(api))
    remote = keep_latest(items, ["file_hash_sha256"], [], ASSET_ATTRIBUTES).drop("_last")
    listed_links = items.groupBy("file_hash_sha256").agg(
        F.collect_set(F.struct("remote_asset_id", "advertiser_id")).alias("_new_links")
    )
    local = local_assets.select(
        "file_hash_sha256", "id", *ASSET_ATTRIBUTES, F.col("links").alias("_old_links")
    )
    known = local.join(listed_links, "file_hash_sha256", "left")
    fresh = remote.join(local.select("file_hash_sha256"), "file_hash_sha256", "left_anti")
    max_id = local_assets.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    numbered = number_rows(fresh, ["_first", "file_hash_sha256"], max_id).drop("_first")
    numbered = numbered.join(listed_links, "file_hash_sha256", "left")
    known = known.select(
        "file_hash_sha256",
        "id",
        *ASSET_ATTRIBUTES,
        F.array_sort(
            F.array_distinct(F.concat(F.coalesce("_old_links", F.array()), F.coalesce("_new_links", F.array())))
        ).alias("links"),
    )
    numbered = numbered.select(
        "file_hash_sha256", "id", *ASSET_ATTRIBUTES, F.array_sort("_new_links").alias("links")
    )
    return known.unionByName(numbered).select(*ASSET_COLUMNS)


# ------------------------------------------------------------ packages


def unknown_packages(spend_facts: DataFrame, apps: DataFrame) -> DataFrame:
    """Packages with spend but no app in the catalog (exact comparison)."""
    known = apps.filter(F.col("package_name").isNotNull()).select("package_name")
    return spend_facts.select("package_name").distinct().join(known, "package_name", "left_anti")


def apply_package_lookups(lookups: DataFrame) -> DataFrame:
    """Outcome per (package, account): the latest answered lookup decides.

    An empty app id list is a ``miss``; otherwise the package is ``bound``
    to the first app id found.
    """
    latest = lookups.groupBy("package_name", "client_id").agg(
        F.max_by("appids", F.struct("fetched_at", "page_id")).alias("appids")
    )
    found = F.coalesce(F.size("appids"), F.lit(0)) > 0
    return latest.select(
        "package_name",
        "client_id",
        F.when(found, F.lit("bound")).otherwise(F.lit("miss")).alias("outcome"),
        F.when(found, F.get("appids", 0)["value"]).alias("app_id"),
    )


def package_candidates(unknown: DataFrame, accounts: DataFrame, misses: DataFrame) -> DataFrame:
    """Each unknown package with each lookup-capable account not yet ruled out.

    The result is, by definition, every (package, account) pair minus the
    recorded misses; accounts are a small dimension of API credentials.
    """
    capable = accounts.filter(F.col("connect_client_id").isNotNull()).select("client_id").distinct()
    pairs = unknown.select("package_name").distinct().crossJoin(capable)
    return pairs.join(misses.select("package_name", "client_id"), ["package_name", "client_id"], "left_anti")


def bind_found_packages(apps: DataFrame, outcomes: DataFrame, unknown: DataFrame) -> DataFrame:
    """Binds found app ids to their package (smallest package on conflict).

    Only lookups of packages that are still unknown count.
    """
    bound = (
        outcomes.filter(F.col("outcome") == "bound")
        .join(unknown.select("package_name"), "package_name", "left_semi")
        .groupBy("app_id")
        .agg(F.min("package_name").alias("package_name"))
    )
    return update_by_key(apps, bound, ["app_id"])


def bind_analytics_keys(analytics_apps: DataFrame, package: DataFrame, appkey: str) -> DataFrame:
    """Binds a package to an analytics appkey.

    ``package`` holds the app's package in a one-row frame (column
    ``package_name``; empty or NULL means nothing changes). If ``appkey``
    is known it gets the package; otherwise the row of that package with the
    lowest appkey is re-keyed to ``appkey``.
    """
    p = package.filter(F.col("package_name").isNotNull()).select(
        F.col("package_name").alias("_p")
    ).limit(1)
    known = analytics_apps.filter(F.col("appkey") == appkey).select(F.lit(True).alias("_known"))
    target = (
        analytics_apps.join(p, F.col("package_name") == F.col("_p"), "inner")
        .groupBy()
        .agg(F.min("appkey").alias("_target"))
    )
    out = analytics_apps.select(
        "*",
        p.scalar().alias("_p"),
        known.select(F.max("_known")).scalar().alias("_known"),
        target.scalar().alias("_target"),
    )
    has_p = F.col("_p").isNotNull()
    is_k = F.col("appkey") == appkey
    known_k = F.coalesce(F.col("_known"), F.lit(False))
    return out.select(
        F.when(has_p & ~known_k & (F.col("appkey") == F.col("_target")), F.lit(appkey))
        .otherwise(F.col("appkey"))
        .alias("appkey"),
        "name",
        F.when(has_p & is_k, F.col("_p")).otherwise(F.col("package_name")).alias("package_name"),
        "key_id",
    )


# ------------------------------------------------------------- catalog


def app_catalog(apps: DataFrame, analytics_apps: DataFrame) -> DataFrame:
    """Apps with their analytics appkeys (one row per app and appkey)."""
    keys = analytics_apps.filter(F.col("package_name").isNotNull()).select("package_name", "appkey")
    return apps.join(keys, "package_name", "left").select(
        "id", "app_id", "app_name", "client_id", "package_name", "icon", "appkey"
    )


def unbound_apps(apps: DataFrame) -> DataFrame:
    """Apps that have no package bound yet."""
    return apps.filter(F.col("package_name").isNull()).select(
        "id", "app_id", "app_name", "client_id", "icon"
    )


def advertiser_owners(advertisers: DataFrame) -> DataFrame:
    """Owners with the advertisers they own and the advertisers' labels."""
    return advertisers.filter(F.col("owner_uid").isNotNull()).select(
        F.col("owner_uid").alias("uid"), "advertiser_id", "remark"
    )


def reassign_advertisers(advertisers: DataFrame, uid: int, advertiser_ids: Sequence[str]) -> DataFrame:
    """Gives ``uid`` exactly the listed advertisers, taking them from any
    previous owner; advertisers it owned but are not listed lose their owner."""
    listed = F.col("advertiser_id").isin(*advertiser_ids) if advertiser_ids else F.lit(False)
    owner = (
        F.when(listed, F.lit(uid).cast("bigint"))
        .when(F.col("owner_uid") == uid, F.lit(None).cast("bigint"))
        .otherwise(F.col("owner_uid"))
    )
    return advertisers.select("advertiser_id", owner.alias("owner_uid"), "remark")


ASSET_LIST_COLUMNS = [
    "id",
    "assets_name",
    "file_hash_sha256",
    "asset_type",
    "file_format",
    "width",
    "height",
    "file_url",
    "local_path",
]


def search_assets(
    assets: DataFrame,
    text: str | None,
    formats: Sequence[str],
    sizes: Sequence[str],
) -> DataFrame:
    """Stored assets by literal name substring, file formats and ``WxH`` sizes.

    An empty format or size list matches nothing; the text is a literal,
    case-sensitive substring. Sorted by id.
    """
    df = assets.filter(F.col("local_path").isNotNull())
    if text:
        df = df.filter(F.col("assets_name").contains(F.lit(text)))
    df = df.filter(F.col("file_format").isin(*formats) if formats else F.lit(False))
    cond = F.lit(False)
    for s in sizes:
        w, _, h = s.partition("x")
        if w.isdigit() and h.isdigit():
            cond = cond | ((F.col("width") == int(w)) & (F.col("height") == int(h)))
    return df.filter(cond).select(*ASSET_LIST_COLUMNS).orderBy("id")


def match_assets(assets: DataFrame, asset_type: str, width: int, height: int) -> DataFrame:
    """Stored assets of an exact type and pixel size."""
    return assets.filter(
        F.col("local_path").isNotNull()
        & (F.col("asset_type") == asset_type)
        & (F.col("width") == width)
        & (F.col("height") == height)
    ).select(*ASSET_LIST_COLUMNS)
