"""Laws of the model jobs on the smallest tables: counts, orderings, choices and written output."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.plans import page_jobs, recommender_jobs


def _rated(spark, d):
    return spark.read.parquet(f"{d}/ratings.parquet").filter("rating is not null")


def _non_increasing(df, key, rank="rank", score="score"):
    w = Window.partitionBy(key).orderBy(rank)
    return df.withColumn("_prev", F.lag(score).over(w)).filter(F.col("_prev") < F.col(score)).count() == 0


def test_als_fit_has_one_row_per_id(spark, sf0001, scratch):
    factors = recommender_jobs.als_fit(spark, sf0001, scratch)
    rated = _rated(spark, sf0001)
    assert factors.filter("side = 'user'").count() == rated.select("user_id").distinct().count()
    assert factors.filter("side = 'item'").count() == rated.select("item_id").distinct().count()
    assert factors.groupBy("side", "id").count().filter("count > 1").count() == 0
    assert factors.filter(F.size("features") != 20).count() == 0
    assert os.path.isdir(os.path.join(scratch, "model"))


def test_all_user_lists_are_complete_and_ordered(spark, sf0001, scratch):
    recs = recommender_jobs.recommend_all_users(spark, sf0001, scratch)
    rated = _rated(spark, sf0001)
    n_items = rated.select("item_id").distinct().count()
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("item_id").alias("d"))
    assert per_user.count() == rated.select("user_id").distinct().count()
    assert per_user.filter((F.col("n") != min(10, n_items)) | (F.col("d") != F.col("n"))).count() == 0
    assert _non_increasing(recs, "user_id")


def test_all_item_lists_are_complete_and_ordered(spark, sf0001, scratch):
    recs = recommender_jobs.recommend_all_items(spark, sf0001, scratch)
    rated = _rated(spark, sf0001)
    n_users = rated.select("user_id").distinct().count()
    per_item = recs.groupBy("item_id").agg(F.count("*").alias("n"))
    assert per_item.count() == rated.select("item_id").distinct().count()
    assert per_item.filter(F.col("n") != min(10, n_users)).count() == 0
    assert _non_increasing(recs, "item_id")


def test_recommend_job_answers(spark, sf0001, scratch):
    answers = recommender_jobs.recommend_job(spark, sf0001, scratch)
    assert set(r["kind"] for r in answers.select("kind").distinct().collect()) <= {"user", "item"}
    assert _non_increasing(answers, "request_id")
    assert answers.groupBy("request_id", "other_id").count().filter("count > 1").count() == 0
    # Repeated requests for the same target get identical lists.
    lists = answers.groupBy("kind", "target_id", "request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_id"))).alias("l"))
    assert lists.groupBy("kind", "target_id").agg(F.count_distinct("l").alias("n")).filter("n > 1").count() == 0
    profile = spark.read.parquet(os.path.join(scratch, "profile")).first()
    assert profile["n_ratings"] == _rated(spark, sf0001).count()


def test_tree_predict_scores_every_page_to_classify(spark, sf0001, scratch):
    scored = page_jobs.tree_predict(spark, sf0001, scratch)
    pages = spark.read.parquet(f"{sf0001}/web_pages.parquet")
    assert scored.count() == pages.filter("label is null").count()
    bad = scored.filter(~(((F.col("prediction") == 0) & (F.col("description") == "ephemeral"))
                          | ((F.col("prediction") == 1) & (F.col("description") == "evergreen"))))
    assert bad.count() == 0


def test_tree_grid_picks_last_best_and_refits(spark, sf0001, scratch):
    trials = page_jobs.tree_grid_search(spark, sf0001, scratch).collect()
    assert sorted(t["trial"] for t in trials) == list(range(50))
    assert [(t["impurity"], t["max_depth"], t["max_bins"]) for t in sorted(trials, key=lambda t: t["trial"])][:6] == [
        ("gini", 3, 3), ("gini", 3, 5), ("gini", 3, 10), ("gini", 3, 50), ("gini", 3, 100), ("gini", 5, 3)]
    chosen = [t for t in trials if t["chosen"]]
    scored = [t for t in trials if t["auc"] is not None]
    if scored:
        best = max(t["auc"] for t in scored)
        assert len(chosen) == 1 and chosen[0]["auc"] == best
        assert chosen[0]["trial"] == max(t["trial"] for t in scored if t["auc"] == best)
        assert os.path.isdir(os.path.join(scratch, "best", "tree"))
    else:
        assert chosen == []


def test_tree_fit_reports_its_tree(spark, sf0001, scratch):
    row = page_jobs.tree_fit(spark, sf0001, scratch).first()
    assert row["depth"] <= 10 and row["num_nodes"] <= 2 ** (row["depth"] + 1) - 1
    assert os.path.isdir(os.path.join(scratch, "tree")) and os.path.isdir(os.path.join(scratch, "dictionary"))


def test_tree_tuning_writes_all_trials_and_keeps_the_grid_winner(spark, sf0001, scratch):
    row = page_jobs.tree_tuning_job(spark, sf0001, scratch).first()
    trials = spark.read.parquet(os.path.join(scratch, "trials", "trial_key=*")).collect()
    assert len(trials) == 64
    grid_trials = [t for t in trials if t["search"] == "grid"]
    scored = [t for t in grid_trials if t["auc"] is not None]
    if scored:
        best = max(t["auc"] for t in scored)
        last = max((t for t in scored if t["auc"] == best), key=lambda t: t["trial"])
        assert (row["best_impurity"], row["best_max_depth"], row["best_max_bins"]) == (
            last["impurity"], last["max_depth"], last["max_bins"])
        assert row["validation_auc"] == best
        assert os.path.isdir(os.path.join(scratch, "scored"))
