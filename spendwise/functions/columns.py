"""Column helpers.

All helpers build plain Catalyst expressions so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"

# A plain decimal number as the ad-buying API writes money and ratios:
# optional minus sign, digits, optional fraction. Anything else ("", "-",
# "N/A", "1,024.50", padded text) is not a number and reads as zero.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Money text to DECIMAL(18,6); text that is not a plain decimal is 0."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(MONEY)), F.lit(0).cast(MONEY)
    )


def ratio(c: Column | str) -> Column:
    """Ratio text to DOUBLE; text that is not a plain decimal is 0.0."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double")), F.lit(0.0)
    )


def yyyymmdd_date(c: Column | str) -> Column:
    """The day of a ``yyyyMMdd[HHmmss]`` stamp (first eight characters)."""
    return F.try_to_date(F.substring(_col(c), 1, 8), "yyyyMMdd")


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a whole number written with digits only."""
    return _col(c).rlike(r"^[0-9]+\z")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 unless ``den`` is positive (NULL is not).

    The division is done in exact decimal arithmetic and only the result
    is converted, so it agrees with a decimal engine to the last digit.
    """
    return F.when(den > 0, (num / den).cast("double")).otherwise(F.lit(0.0))


def ieee_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with IEEE-754 semantics for a zero denominator.

    ``x / 0`` is +Infinity for positive ``x`` and -Infinity for negative
    ``x``; ``0 / 0`` is NULL here (IEEE NaN), because Spark orders NaN above
    every number and would let it pass ``>`` tests that IEEE NaN fails.
    """
    n = num.cast("double")
    d = den.cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def arrival_order(*cols: str) -> Column:
    """Struct used to order arrivals of the same key (earliest sorts first)."""
    return F.struct(*[F.col(c) for c in cols])


def comma_items(c: Column | str) -> Column:
    """Distinct, trimmed, non-empty items of a comma-separated list."""
    items = F.transform(F.split(_col(c), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def hhmm_minutes(c: Column | str) -> Column:
    """Minutes of day of an ``H:MM`` clock text, NULL when it does not read so."""
    c = _col(c)
    ok = c.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    parts = F.split(c, ":")
    return F.when(
        ok,
        F.get(parts, 0).cast("int") * 60 + F.get(parts, 1).cast("int"),
    )


def parse_once(df, expr: Column, name: str):
    """Adds column ``name`` = ``expr``, evaluated exactly once per row.

    A parsed document referenced by several filters and projections would
    otherwise be inlined into each of them by the optimizer (projection
    collapsing and filter pushdown substitute the alias), re-parsing the
    text every time. Producing it from a one-element ``explode`` (a Generate
    node) keeps it a computed attribute that is never substituted.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def count(c: Column | str) -> Column:
    """A whole count written as a number, also with zeros behind a point; else NULL."""
    c = _col(c)
    exact = c.try_cast("decimal(38,6)")
    whole = exact.try_cast("bigint")
    return F.coalesce(c.try_cast("bigint"), F.when(whole == exact, whole))


def parse_report_pages(pages, row_type: str, complete):
    """Adds ``reason``, why a landed report page can't be used, or NULL, its ``rows``
    and ``total_pages``, how many pages the report says it has (NULL unless a whole number).

    The first reason that applies: ``http`` (status not 200), ``json`` (no body,
    or not one JSON document), ``code`` (code not the text "0", or no data),
    ``field`` (``complete`` isn't true of every row). The body is parsed once,
    within brackets, so text behind the document makes it invalid; single
    quotes and a numeric code aren't accepted.
    """
    page = f"array<struct<code:variant,data:struct<list:array<{row_type}>,page_info:variant>>>"
    body = F.concat(F.lit("["), "body", F.lit("]"))
    parsed = parse_once(pages, F.from_json(body, page, {"allowSingleQuotes": "false"}), "_said")
    said, holds = F.get("_said", 0), lambda condition: F.coalesce(condition, F.lit(False))
    accepted = (F.schema_of_variant(said["code"]) == "STRING") & (F.try_variant_get(said["code"], "$", "string") == "0") & said["data"].isNotNull()
    total = F.try_variant_get(said["data"]["page_info"], "$.total_page", "variant")
    pages_told = F.when(F.schema_of_variant(total) != "STRING", count(F.try_variant_get(total, "$", "string")))
    return parsed.withColumns({"rows": said["data"]["list"], "total_pages": pages_told}).withColumn(
        "reason",
        F.when(F.col("http_status") != 200, F.lit("http"))
        .when(~holds((F.size("_said") == 1) & said.isNotNull()), F.lit("json"))
        .when(~holds(accepted), F.lit("code"))
        .when(~holds(F.forall("rows", complete)), F.lit("field")),
    ).drop("_said")
