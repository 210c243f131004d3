"""Rollups against expected-result SQL over the fact tables."""

import duckdb
import pytest

from spendwise.plans import ingest, oracles
from spendwise.plans.warehouse import Warehouse
from test_oracle_sql import canon


@pytest.mark.parametrize("name", ["spend_rollup", "campaign_stats", "earnings_rollup"])
def test_rollup_matches_sql(spark, sf001, name):
    w = Warehouse(spark, sf001)
    con = duckdb.connect()
    con.register("spend_facts", w.spend_facts.drop("_first", "_last").toPandas())
    con.register("earnings_facts", w.earnings_facts.drop("_first", "_last").toPandas())
    got = [tuple(r) for r in getattr(ingest, name)(spark, sf001).collect()]
    rel = con.sql(oracles.sql_text(name))
    assert canon(got) == canon(rel.fetchall())
