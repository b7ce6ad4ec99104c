"""The recommender: explicit-feedback ALS from ``pyspark.ml``, its factors and its lists.

Ratings are fitted as stored (repeated rows each count, values are not clipped) and
predictions are the unclipped dot product of a user's and a film's factors.

ALS itself takes ids of 32 bits. Where a log has larger ones, all its ids are numbered, and the
dictionaries stay with the model: everything that leaves it carries the log's own ids.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.factors import predict_pairs, top_k_by_dot
from kestrel.operators.metrics import rmse
from kestrel.operators.ordering import dense_index
from kestrel.session import checkpoint_folder_if_any

# Settings of the recommender job: rank, iterations, regularisation.
DEFAULT_RANK = 20
DEFAULT_ITERATIONS = 15
DEFAULT_REG_PARAM = 0.1
DEFAULT_SEED = 42
TOP_K = 10
# User and item blocks of a fit. Starting factors are drawn per block, so another number gives
# another model: raise it for a larger cluster, and keep it to compare fits.
DEFAULT_BLOCKS = 8


@dataclass
class IdCodes:
    """The number that stands for each user and film: tables (id bigint, code int), in order of id."""

    users: DataFrame
    items: DataFrame

    def encode(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """``rows`` with codes for those of user_id and item_id that it has.

        Unknown ids are dropped, or with ``how='left'`` become -1, which stands for none.
        """
        for side, key in ((self.users, "user_id"), (self.items, "item_id")):
            if key in rows.columns:
                codes = side.select(F.col("id").alias(key), F.col("code").alias("_code"))
                rows = rows.join(codes, key, how).withColumn(key, F.coalesce("_code", F.lit(-1))).drop("_code")
        return rows

    def decode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ids for those of user_id and item_id that it has."""
        for side, key in ((self.users, "user_id"), (self.items, "item_id")):
            if key in rows.columns:
                ids = side.select(F.col("code").alias(key), F.col("id").alias("_id"))
                rows = rows.join(ids, key).withColumn(key, F.col("_id")).drop("_id")
        return rows


def id_codes(rated: DataFrame) -> IdCodes | None:
    """Codes for the ids of ``rated``, or None if all ids fit in 32 bits as they are."""
    columns = ("user_id", "item_id")
    if all(rated.schema[c].dataType.simpleString() == "int" for c in columns):
        return None
    ends = rated.agg(*(f(c) for c in columns for f in (F.min, F.max))).first()
    if all(v is None or -(2**31) <= v < 2**31 for v in ends):
        return None
    return IdCodes(*(dense_index(rated, c, "code").withColumnRenamed(c, "id") for c in columns))


@dataclass
class FactorTables:
    """Fitted factors (id int, features) of users and films."""

    userFactors: DataFrame
    itemFactors: DataFrame


@dataclass
class FactorModel:
    """A fitted recommender: its factors, and the codes of its ids where it has any."""

    als: FactorTables
    codes: IdCodes | None = None

    @property
    def userFactors(self) -> DataFrame:
        return self._factors(self.als.userFactors, "user_id")

    @property
    def itemFactors(self) -> DataFrame:
        return self._factors(self.als.itemFactors, "item_id")

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``, NaN where the model does not know the user or the film.

        With codes, user_id and item_id are the codes.
        """
        scored = predict_pairs(rows, self.als.userFactors, self.als.itemFactors, how="left")
        return scored.withColumn("prediction", F.coalesce("prediction", F.lit(float("nan"))))

    def _factors(self, factors: DataFrame, key: str) -> DataFrame:
        if self.codes is None:
            return factors
        return self.codes.decode(factors.withColumnRenamed("id", key)).select(F.col(key).alias("id"), "features")


def als_input(rated: DataFrame) -> DataFrame:
    """user_id int, item_id int, rating: the columns ALS reads."""
    return rated.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
    )


def fit_als(
    rated: DataFrame,
    rank: int = DEFAULT_RANK,
    iterations: int = DEFAULT_ITERATIONS,
    reg_param: float = DEFAULT_REG_PARAM,
    seed: int = DEFAULT_SEED,
    n_blocks: int = DEFAULT_BLOCKS,
) -> tuple[FactorModel, int]:
    """Fits explicit-feedback ALS; returns the model and the wall time of the fit in ms.

    Lineage is cut every 10 iterations when the session has a checkpoint folder. Columns of 32 bits
    are taken as they are; wider ones are looked through first for ids that need codes.
    """
    spark = rated.sparkSession
    checkpoint_folder_if_any(spark)
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg_param, seed=seed,
        userCol="user_id", itemCol="item_id", ratingCol="rating",
        implicitPrefs=False, nonnegative=False, coldStartStrategy="nan",
        numUserBlocks=n_blocks, numItemBlocks=n_blocks, checkpointInterval=10,
    )
    codes = id_codes(rated)
    if codes is not None:
        codes = IdCodes(codes.users.checkpoint(), codes.items.checkpoint())
        rated = codes.encode(rated.select("user_id", "item_id", "rating"))
    data = als_input(rated)
    t0 = time.perf_counter()
    model = als.fit(data)
    fit_ms = int(round((time.perf_counter() - t0) * 1000))
    return FactorModel(FactorTables(model.userFactors, model.itemFactors), codes), fit_ms


def factor_table(model: FactorModel) -> DataFrame:
    """side ('user' or 'item'), id bigint, features array<float>: one row per fitted id."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint"), "features")
    return users.unionByName(items)


def repeats_counted(rows: DataFrame) -> DataFrame:
    """user_id, item_id, rating, weight: identical (user, film, rating) rows counted once.

    Scoring then joins each distinct triple instead of every repeat, which keeps a user who
    re-rates the same films many times from flooding one join task.
    """
    return rows.groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("weight"))


def predictions(model: FactorModel, counted: DataFrame) -> DataFrame:
    """``counted`` rows (see :func:`repeats_counted`) with ``prediction``, NaN for cold users and films."""
    if model.codes is not None:
        counted = model.codes.encode(counted, "left")
    scored = model.transform(counted.select(F.col("user_id").cast("int"), F.col("item_id").cast("int"), "rating", "weight"))
    return scored.withColumn("prediction", F.col("prediction").cast("double"))


def model_rmse(model: FactorModel, rows: DataFrame) -> DataFrame:
    """rmse, rmse_scored, n_rows, n_scored of the model on ``rows`` (see ``metrics.rmse``).

    Rows whose user or film was not in the fitting rows are unscorable and count only in
    n_rows. Rows that have a ``weight`` are taken as counted already.
    """
    return rmse(predictions(model, rows if "weight" in rows.columns else repeats_counted(rows)), weight_col="weight")


def recommend_all_users(model: FactorModel, k: int = TOP_K) -> DataFrame:
    """user_id, rank, item_id, score: the k best films for every fitted user, rated ones included."""
    return _lists(model.userFactors, model.itemFactors, k, "user_id", "item_id")


def recommend_all_items(model: FactorModel, k: int = TOP_K) -> DataFrame:
    """item_id, rank, user_id, score: the k best users for every fitted film."""
    return _lists(model.itemFactors, model.userFactors, k, "item_id", "user_id")


def recommend_for_users(model: FactorModel, user_ids: DataFrame, k: int = TOP_K) -> DataFrame:
    """user_id, rank, item_id, score for the distinct fitted users among ``user_ids.user_id``."""
    wanted = user_ids.select(F.col("user_id").alias("id")).distinct()
    return _lists(model.userFactors.join(wanted, "id", "left_semi"), model.itemFactors, k, "user_id", "item_id")


def recommend_for_items(model: FactorModel, item_ids: DataFrame, k: int = TOP_K) -> DataFrame:
    """item_id, rank, user_id, score for the distinct fitted films among ``item_ids.item_id``."""
    wanted = item_ids.select(F.col("item_id").alias("id")).distinct()
    return _lists(model.itemFactors.join(wanted, "id", "left_semi"), model.userFactors, k, "item_id", "user_id")


def _lists(queries: DataFrame, candidates: DataFrame, k: int, key: str, other: str) -> DataFrame:
    return top_k_by_dot(queries, candidates, k).select(
        F.col("query_id").alias(key), "rank", F.col("candidate_id").alias(other), "score")
