"""A hot key holding a third of the rows: results stay whole and exact, and repeats
are combined map-side before the shuffle."""

from __future__ import annotations

import datetime as d

from pyspark.sql import functions as F

from claimsift.operators.feed import current_claims
from claimsift.operators.predictions import latest_prediction_per_claim
from claimsift.sources.tables import CLAIM_NARRATIVES, PREDICTION_LOG


def _hot_feed(spark, n=3000):
    # Made-up feed: claim 7 is re-delivered for a third of all rows.
    rows = []
    for i in range(n):
        cid = 7 if i % 3 == 0 else 1000 + i
        ts = d.datetime(2026, 1, 1) + d.timedelta(minutes=(i % 30) if cid == 7 else i)
        rows.append((cid, "warranty", "RX-4410", "D1", "DE", ts.minute, f"text {cid} {ts.minute}", d.date(2026, 1, 1),
                     ts))
    return spark.createDataFrame(rows, CLAIM_NARRATIVES).repartition(6)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_claims_with_hot_claim(spark):
    feed = _hot_feed(spark)
    out = {r["claim_id"]: r for r in current_claims(feed).collect()}
    assert len(out) == 1 + 2000
    assert out[7]["n_versions"] == 10 and out[7]["ingest_ts"] == d.datetime(2026, 1, 1, 0, 27)
    assert "partial_max" in _plan(current_claims(feed))


def test_latest_prediction_with_hot_claim(spark):
    rows = [
        (7 if i % 3 == 0 else i, "s", "m", "DE", d.datetime(2026, 1, 1), i % 8, 0.5,
         d.date(2026, 1, 1) + d.timedelta(days=i % 5), "models:/m/16")
        for i in range(3000)
    ]
    log = spark.createDataFrame(rows, PREDICTION_LOG).repartition(6)
    out = latest_prediction_per_claim(log)
    got = {r["claim_id"]: r for r in out.collect()}
    assert got[7]["rec_create_date"] == d.date(2026, 1, 5) and got[7]["n_runs"] == 5
    assert "partial_max" in _plan(out)


def test_global_rank_with_many_ties_on_the_first_key(spark):
    from claimsift.functions.distributed import global_rank

    df = spark.range(3000).withColumn("v", F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")))
    ranked = global_rank(df, [F.col("v"), F.col("id")]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 3001))
    assert [r["id"] for r in ranked][:3] == [0, 1, 3]


def test_row_scoring_plan_is_narrow_with_pushed_date_filter(spark, small):
    from claimsift.plans import scoring
    from claimsift.sources.tables import read_table

    feed = read_table(spark, small, "claim_narratives").repartition(32)  # plenty of partitions: no spreading
    model = scoring.pinned_model(spark, small)
    plan = _plan(scoring.score_recent(feed.filter("claim_id IS NOT NULL"), model, "2026-06-30"))
    assert "ArrowEvalPython" in plan
    # The only exchange is the test's own repartition; scoring adds none.
    assert plan.count("Exchange") == 1
    direct = _plan(scoring.score_recent(read_table(spark, small, "claim_narratives"), model, "2026-06-30",
                                        ).limit(1))
    assert "PushedFilters: [IsNotNull(rec_create_date), GreaterThanOrEqual(rec_create_date,2026-06-23)]" in direct


def test_logits_plan_shuffles_once_and_broadcasts_the_model(spark, small):
    from claimsift.plans import scoring

    plan = _plan(scoring.class_logits(spark, small))
    assert "BroadcastHashJoin" in plan
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    # One shuffle of the claims (the de-duplication the aggregate then reuses);
    # the other pivots the small weight table per token id before broadcasting it.
    data_side = [line for line in shuffles if "claim_id" in line]
    assert len(data_side) == 1 and "ingest_ts" in data_side[0]
    assert all("token_id" in line for line in shuffles if line not in data_side)
