"""Typed scans of the stored tables.

Every table has an explicit schema, so a scan never infers types and a
column that drifts in the files fails loudly instead of changing a report.
Tables live in a folder as ``<name>.parquet`` (a file or a directory of
part files, optionally partitioned).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(18,6)"

SCHEMAS: dict[str, str] = {
    # Landed responses of the ad-buying (spend) report.
    "spend_pages": (
        "page_id bigint, advertiser_id string, range_start date, range_end date, "
        "page int, page_size int, fetched_at timestamp_ntz, http_status int, body string"
    ),
    # Landed responses of the monetization (earnings) report.
    "earnings_pages": (
        "page_id bigint, client_id string, stat_date date, page int, page_size int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    # Other landed responses; which context columns are set depends on kind.
    "api_pages": (
        "page_id bigint, kind string, advertiser_id string, client_id string, "
        "appkey string, key_id bigint, req_date date, package_name string, "
        "creative_size_id string, page int, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    # Stored daily spend rollup, filed under the day it was observed.
    "spend_snapshots": (
        f"advertiser_id string, package_name string, country string, stat_date date, "
        f"record_date date, cost {MONEY}, iaa {MONEY}, active bigint, install_count bigint"
    ),
    # Stored daily spend rollup per package, filed like the one above.
    "package_snapshots": (
        f"package_name string, country string, stat_date date, record_date date, "
        f"cost {MONEY}, iaa {MONEY}, active bigint"
    ),
    # Running totals of the day, filed every half hour.
    "intraday_spend": f"advertiser_id string, package_name string, time timestamp_ntz, cost {MONEY}, iaa {MONEY}",
    "ad_apps": (
        "id bigint, app_id string, app_name string, client_id string, "
        "package_name string, icon string, budget_plan string, "
        "products array<struct<advertiser_id:string,product_id:string>>"
    ),
    "analytics_apps": "appkey string, name string, package_name string, key_id bigint",
    "ad_accounts": "client_id string, remark string, connect_client_id string",
    "advertisers": "advertiser_id string, remark string, owner_uid bigint",
    "pause_rules": (
        f"id bigint, enabled boolean, remark string, advertisers string, "
        f"min_cost {MONEY}, max_cost {MONEY}, active_count bigint, require_roas double, "
        f"operator int, operation int, check_hour int, check_minute int"
    ),
    "ops_log": (
        f"entry_id bigint, kind string, task_id bigint, stat_date date, "
        f"logged_at timestamp_ntz, operation int, campaign_id string, cost {MONEY}, "
        f"iaa {MONEY}, active_count bigint"
    ),
    "ad_requests": (
        "id bigint, request_id string, advertiser_id string, campaign_name string, "
        "uid bigint, create_params string, campaign_id bigint, create_time timestamp_ntz"
    ),
    "local_assets": (
        "id bigint, assets_name string, file_hash_sha256 string, width int, height int, "
        "asset_type string, file_url string, file_format string, local_path string, "
        "cover_url string, file_size bigint, video_play_duration bigint, "
        "links array<struct<remote_asset_id:bigint,advertiser_id:string>>"
    ),
}


def schema_of(name: str) -> StructType:
    """The StructType of a stored table (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of table ``name`` under folder ``root``.

    The declared schema is applied to the Parquet scan, so only the columns
    a plan uses are read and filters reach the scan as pushed filters.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy, memoised access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        from spendwise.session import configure

        self.spark = configure(spark)
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
