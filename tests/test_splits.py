import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import dense_index, with_positions
from kestrel.operators.splits import kfold_blocks, random_split, user_holdout
from kestrel.plans import rating_queries
from tests.sqlcheck import assert_matches_sql


def _rows(spark, users):
    return spark.createDataFrame([(i + 1, u, 100 + i, 3.0, None) for i, u in enumerate(users)],
                                 "seq long, user_id long, item_id long, rating double, ts long")


@pytest.mark.parametrize("n,want", [(10, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]), (7, [1, 1, 2, 3, 3, 4, 5])])
def test_kfold_blocks(spark, n, want):
    got = [r["block"] for r in kfold_blocks(_rows(spark, [1] * n)).orderBy("seq").collect()]
    assert got == want


def test_user_holdout_positions(spark):
    rows = _rows(spark, [1, 2, 1, 1, 2, 3, 1, 2])
    test = sorted(r["seq"] for r in user_holdout(rows, 2, 3).filter("role = 'test'").collect())
    assert test == [3, 4, 5, 8]


@pytest.mark.parametrize("cap,want", [(3, [3, 4, 5]), (0, [3, 4, 5, 8])])
def test_capped_holdout(spark, cap, want):
    rows = _rows(spark, [1, 2, 1, 1, 2, 3, 1, 2])
    test = sorted(r["seq"] for r in user_holdout(rows, 2, 3, cap).filter("role = 'test'").collect())
    assert test == want


def test_copies_straddling_the_window(spark):
    # Three copies of seq 2 for user 1; positions 2, 3, 4; window 1..3 takes two of them.
    rows = spark.createDataFrame([(1, 1, 5, 4.0, None)] + [(2, 1, 6, 2.0, None)] * 3 + [(3, 1, 7, 1.0, None)],
                                 "seq long, user_id long, item_id long, rating double, ts long")
    roles = [(r["seq"], r["role"]) for r in user_holdout(rows, 1, 3).collect()]
    assert sorted(roles) == [(1, "test"), (2, "base"), (2, "test"), (2, "test"), (3, "base")]


def test_positions_in_many_buckets_equal_global_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("seq"), F.lit(1).alias("x"))
    df = df.unionByName(df.limit(50))  # some copies
    numbered, n = with_positions(df.repartition(13), "seq", "pos", rows_per_bucket=300)
    assert n == 5050
    got = numbered.groupBy("seq").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi")).orderBy("seq").collect()
    expected = df.withColumn("p", F.row_number().over(Window.orderBy("seq"))).groupBy("seq").agg(
        F.min("p").alias("lo"), F.max("p").alias("hi")).orderBy("seq").collect()
    assert got == expected
    assert numbered.select("pos").distinct().count() == n


def test_dense_index_large_path(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(300)] * 2, "k string")
    small = {r["k"]: r["i"] for r in dense_index(keys, "k", "i").collect()}
    large = {r["k"]: r["i"] for r in dense_index(keys, "k", "i", single_task_limit=10).collect()}
    assert small == large == {f"k{i:04d}": i for i in range(300)}


def test_random_split_ignores_partitioning(spark, sf001):
    rated = spark.read.parquet(f"{sf001}/ratings.parquet").filter("rating is not null")
    a = random_split(rated, ["user_id", "item_id"]).select("seq", "split")
    b = random_split(rated.repartition(7, "item_id"), ["user_id", "item_id"]).select("seq", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_pair = random_split(rated, ["user_id", "item_id"]).groupBy("user_id", "item_id").agg(
        F.count_distinct("split").alias("n"))
    assert per_pair.filter("n > 1").count() == 0


@pytest.mark.parametrize("name,fn,sql", [
    ("random_split", rating_queries.random_split, rating_queries.RATING_SPLITS_SQL),
    ("split_sizes", rating_queries.split_sizes, rating_queries.RATING_SPLIT_SIZES_SQL),
    ("user_holdout_split", rating_queries.user_holdout_split, rating_queries.USER_HOLDOUT_SQL),
    ("capped_holdout_split", rating_queries.capped_holdout_split, rating_queries.CAPPED_USER_HOLDOUT_SQL),
    ("ratings_profile", rating_queries.ratings_profile, rating_queries.RATINGS_PROFILE_SQL),
    ("users_below_min_ratings", rating_queries.users_below_min_ratings, rating_queries.USERS_BELOW_MIN_RATINGS_SQL),
    ("resolve_requests", rating_queries.resolve_requests, rating_queries.RESOLVED_REQUESTS_SQL),
])
def test_rating_queries_match_sql(spark, sf001, name, fn, sql):
    assert_matches_sql(fn(spark, sf001), sf001, sql)


def test_blocks_equal_position_formula_with_copies(spark):
    from kestrel.operators.ordering import contiguous_blocks

    # Keys with gaps and runs of copies, one run long enough to span two block starts.
    keys = [i * 3 for i in range(400)] + [600] * 250 + [5] * 7 + [1197] * 3
    df = spark.createDataFrame([(k,) for k in keys], "seq long").repartition(5)
    for k in (2, 5, 7):
        got, n = contiguous_blocks(df, k, "seq", rows_per_bucket=90)
        ordered = sorted(keys)
        want = sorted((v, (i * k) // n + 1) for i, v in enumerate(ordered))
        assert sorted((r["seq"], r["block"]) for r in got.collect()) == want


def test_blocks_plan_has_no_full_shuffle(spark, sf0001):
    from kestrel.operators.ordering import contiguous_blocks

    rated = spark.read.parquet(f"{sf0001}/ratings.parquet")
    got, _ = contiguous_blocks(rated, 5, "seq", rows_per_bucket=1000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
