"""Continuous planning of bulk ad requests.

Arriving ad request rows are appended to a queue table; every poll plans
the next ``REQUESTS_PER_POLL`` pending requests whose ads have not been
handled yet, recording each ad once either as a plan or as a skip, so a
replayed or resumed poll never plans an ad twice. Polls are numbered, and what
they recorded bears their number. A backlog is dealt to as many polls as it
needs at once and planned in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.operators import planning
from spendwise.sinks.store import Store


def _handled(store: Store) -> DataFrame | None:
    parts = [store.read(n).select("id") for n in ("ad_group_plans", "skipped_ads") if store.exists(n)]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _open_ads(store: Store) -> DataFrame:
    """Queued ads without a campaign that no poll has handled."""
    queue = store.read("ad_request_queue").filter(F.col("campaign_id").isNull())
    handled = _handled(store)
    return queue if handled is None else queue.join(handled, "id", "left_anti")


def _next_poll(store: Store) -> int:
    """The number after that of the last poll; the first is 0."""
    last = [store.read(n).agg(F.max("poll")).first()[0] for n in ("ad_group_plans", "skipped_ads") if store.exists(n)]
    return max([-1, *[n for n in last if n is not None]]) + 1


def _record(store: Store, open_ads: DataFrame, polls: DataFrame, apps: DataFrame, today: dt.date) -> int:
    """Plans the open ads of the requests in ``polls`` (``request_id, poll``); returns how many there were."""
    ads = store.stage(open_ads.join(polls, "request_id"))
    n = ads.count()
    if n == 0:
        return 0
    poll_of = ads.select("request_id", "poll").distinct()
    for name, df in (("ad_group_plans", planning.plan_ad_groups(ads, apps, today)), ("skipped_ads", planning.skipped_ads(ads))):
        store.append(df.join(poll_of, "request_id").select(*df.columns, "poll"), name)
    return n


def plan_next(store: Store, apps: DataFrame, today: dt.date, limit: int = planning.REQUESTS_PER_POLL) -> int:
    """Plans the next ``limit`` pending requests; returns how many ads were handled."""
    if not store.exists("ad_request_queue"):
        return 0
    open_ads = _open_ads(store)
    picked = planning.pending_requests(open_ads, limit).withColumn("poll", F.lit(_next_poll(store)).cast("bigint"))
    return _record(store, open_ads, F.broadcast(picked), apps, today)


def ad_request_handler(store: Store, apps: DataFrame, today: dt.date) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["id"])
        if store.exists("ad_request_queue"):
            queued = store.read("ad_request_queue").select("id")
            store.append(rows.join(queued, "id", "left_anti"), "ad_request_queue")
        else:
            store.write(rows, "ad_request_queue")
        plan_next(store, apps, today)

    return handle


def drain_pending(store: Store, apps: DataFrame, today: dt.date, limit: int = planning.REQUESTS_PER_POLL) -> None:
    """Plans every pending ad left, in polls of ``limit`` requests each.

    Polls take requests in a fixed order, so which one handles a request is
    known beforehand, and the time doesn't grow with the number of polls.
    """
    if store.exists("ad_request_queue"):
        open_ads = _open_ads(store)
        _record(store, open_ads, planning.request_polls(open_ads, limit, _next_poll(store)), apps, today)
    if not store.exists("ad_group_plans"):
        store.write(planning.plan_ad_groups(store.read("ad_request_queue").limit(0), apps, today), "ad_group_plans")
