"""Physical-plan checks: no Python row UDFs, no single-task windows over full tables."""

from kestrel.operators.ordering import with_positions
from kestrel.plans import rating_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_do_not_use_one_task(spark, sf0001):
    rated = spark.read.parquet(f"{sf0001}/ratings.parquet")
    numbered, _ = with_positions(rated, "seq", "pos", rows_per_bucket=1000)
    assert "SinglePartition" not in _plan(numbered)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(rating_queries.ratings_profile(spark, sf0001))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_per_user_limit_runs_before_the_shuffle(spark, sf0001):
    plan = _plan(rating_queries.user_holdout_split(spark, sf0001))
    partial = plan.find("WindowGroupLimit")
    assert partial >= 0 and "Partial" in plan
    # The partial limit sits below (after, in the printed tree) the exchange on user_id.
    assert plan.rfind("Partial") > plan.find("hashpartitioning(user_id")
