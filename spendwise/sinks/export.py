"""Report export: the flagship report with KPIs as a CSV (or JSON) download.

The CSV keeps the column names and order of the legacy download:
``App Name, Cost, Active, CPI, IAA, Revenue, ROAS, ROAS of today, Duration,
Retain, Advertiser``. A missing app name is written ``Unknown`` and missing
revenue 0; other missing values are left empty. Quoting is standard CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header of the downloadable report, in order.
CSV_HEADER = [
    "App Name",
    "Cost",
    "Active",
    "CPI",
    "IAA",
    "Revenue",
    "ROAS",
    "ROAS of today",
    "Duration",
    "Retain",
    "Advertiser",
]


def report_rows(report_with_kpis: DataFrame) -> DataFrame:
    """Report rows under the download's column names."""
    r = report_with_kpis
    return r.select(
        F.coalesce("app_name", F.lit("Unknown")).alias("App Name"),
        F.col("cost").alias("Cost"),
        F.col("active").alias("Active"),
        F.col("cpi").alias("CPI"),
        F.col("iaa").alias("IAA"),
        F.coalesce("earnings", F.lit(0).cast("decimal(18,6)")).alias("Revenue"),
        F.col("roas").alias("ROAS"),
        F.col("first_day_roas").alias("ROAS of today"),
        F.col("duration").alias("Duration"),
        F.col("r1").alias("Retain"),
        F.col("remark").alias("Advertiser"),
    )


def export_report(report_with_kpis: DataFrame, path: str, fmt: str = "csv") -> None:
    """Writes the report to ``path`` as CSV with a header, or as JSON lines.

    A CSV is one file, for which only the finished rows, one per app, come together.
    """
    rows = report_rows(report_with_kpis)
    writer = (rows.repartition(1) if fmt == "csv" else rows).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
