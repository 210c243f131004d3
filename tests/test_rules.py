"""Rule matching and gating on small made-up rules and stats."""

import datetime as dt
import math
from decimal import Decimal

RULES = "id bigint, enabled boolean, remark string, advertisers string, min_cost decimal(18,6), max_cost decimal(18,6), active_count bigint, require_roas double, operator int, operation int, check_hour int, check_minute int"
STATS = "package_name string, campaign_id string, advertiser_id string, iaa decimal(18,6), cost decimal(18,6), active bigint"
D = Decimal


def _rules(spark, rows):
    return spark.createDataFrame(rows, RULES)


def _fires(rule, stat):
    cost, iaa, active = float(stat.cost), float(stat.iaa), stat.active
    if cost == 0:
        if iaa == 0:
            return None
        roas = math.inf if iaa > 0 else -math.inf
    else:
        roas = iaa / cost
    gate = (rule.active_count is None or active >= rule.active_count or
            (rule.min_cost <= stat.cost and (rule.max_cost is None or stat.cost <= rule.max_cost)))
    t = rule.require_roas
    test = {1: roas < t, 2: roas > t, 3: roas <= t, 4: roas >= t}.get(rule.operator, False)
    return roas if gate and test and rule.operation in (1, 2) else None


def test_match_rules_brute_force(spark, sf001):
    from spendwise.plans import ingest as ingest_jobs
    from spendwise.plans import operations

    due = operations.due_rules(spark, sf001).collect()
    stats = ingest_jobs.campaign_stats(spark, sf001).collect()
    for compat, job in ((False, operations.match_rules), (True, operations.match_rules_compat)):
        want = set()
        for r in due:
            items = {x.strip() for x in r.advertisers.split(",") if x.strip()}
            for s in stats:
                member = (s.advertiser_id in r.advertisers) if compat else (s.advertiser_id in items)
                if member and _fires(r, s) is not None:
                    want.add((r.id, s.campaign_id, s.advertiser_id, s.package_name))
        got = {(m.rule_id, m.campaign_id, m.advertiser_id, m.package_name) for m in job(spark, sf001).collect()}
        assert got == want
