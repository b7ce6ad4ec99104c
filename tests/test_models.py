import pytest
from pyspark.sql import functions as F

from kestrel.functions.hashing import split_uniform
from kestrel.operators.recommend import fit_als, model_rmse, recommend_all_users, recommend_for_users


@pytest.fixture(scope="module")
def planted(spark):
    # A planted low-rank rating matrix: 60 users x 40 films.
    rows = [(u, i, 1.0 + 2 * (u % 2) * (i % 2) + (u % 3) * (i % 3) / 2) for u in range(60) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double").withColumn(
        "u", split_uniform("user_id", "item_id"))
    return df.filter("u < 0.8").drop("u"), df.filter("u >= 0.8").drop("u")


def test_recommendations_are_model_predictions(planted):
    train, _ = planted
    model, _ = fit_als(train, rank=5, iterations=5, reg_param=0.1)
    recs = recommend_all_users(model, 3)
    assert recs.groupBy("user_id").count().filter("count != 3").count() == 0
    pairs = recs.select(F.col("user_id").cast("int"), F.col("item_id").cast("int"), "score")
    scored = model.transform(pairs).select((F.abs(F.col("score") - F.col("prediction"))).alias("d"))
    assert scored.agg(F.max("d")).first()[0] < 1e-4
    subset = recommend_for_users(model, train.select("user_id").distinct().limit(5), 3)
    assert subset.join(recs, ["user_id", "rank", "item_id"]).count() == subset.count()
