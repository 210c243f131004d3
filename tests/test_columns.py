import math
from decimal import Decimal

from pyspark.sql import functions as F

from spendwise.functions.columns import comma_items, hhmm_minutes, ieee_ratio, money, ratio


def test_money_reads_only_plain_decimals(spark):
    # made-up money texts as the ad API writes them, including junk
    vals = ["12.5", "-3", "", "-", "N/A", "1,024.50", " 7", "0.0000", None, "2.1234567"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(money("v")).collect()]
    assert got[:2] == [Decimal("12.500000"), Decimal("-3.000000")]
    assert all(g == Decimal("0") for g in got[2:9])
    assert got[9] == Decimal("2.123457")
    r = [x[0] for x in df.select(ratio("v")).collect()]
    assert r[0] == 12.5 and r[4] == 0.0


def test_ieee_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (1.0, 4.0)], "n double, d double")
    got = [r[0] for r in df.select(ieee_ratio(F.col("n"), F.col("d"))).collect()]
    assert got[0] == math.inf and got[1] is None and got[2] == -math.inf and got[3] == 0.25


def test_comma_items_and_clock(spark):
    df = spark.createDataFrame([(" 11, 1,,11,", "9:05"), ("7300100", "25:xx")], "a string, c string")
    rows = df.select(comma_items("a").alias("i"), hhmm_minutes("c").alias("m")).collect()
    assert sorted(rows[0]["i"]) == ["1", "11"] and rows[0]["m"] == 545
    assert rows[1]["i"] == ["7300100"] and rows[1]["m"] is None
