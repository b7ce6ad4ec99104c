"""Queries over the rating log: profiles, splits, holdouts, request resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.profile import approx_ratings_profile as approx_profile
from kestrel.operators.profile import ratings_profile as profile
from kestrel.operators.profile import users_below_min
from kestrel.operators.requests import resolve_requests as resolve
from kestrel.operators.splits import random_split as hashed_split
from kestrel.operators.splits import split_sizes as sizes
from kestrel.operators.splits import user_holdout
from kestrel.sources.tables import read_rated, read_table

RATING_COLUMNS = ["seq", "user_id", "item_id", "rating", "ts"]


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_ratings, n_users, n_items over the rated rows of the log."""
    return profile(read_rated(spark, data_dir))


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_ratings (exact), n_users_approx, n_items_approx over the rated rows of the log."""
    return approx_profile(read_rated(spark, data_dir))


def users_below_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, n_ratings for known users with fewer than 20 ratings, users with none included."""
    return users_below_min(read_table(spark, data_dir, "users"), read_rated(spark, data_dir))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """request_id, kind_norm, target_id, known for every recommendation request."""
    return resolve(read_table(spark, data_dir, "rec_requests"), read_rated(spark, data_dir))


def rating_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rated rows with ``split`` from the MD5 of '42:<user_id>:<item_id>'."""
    return hashed_split(read_rated(spark, data_dir), ["user_id", "item_id"])


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, user_id, item_id, rating, ts, split: each rated row in train, validation or test."""
    return rating_splits(spark, data_dir).select(*RATING_COLUMNS, "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """split, n_rows for train, validation and test."""
    return sizes(rating_splits(spark, data_dir).select("split"))


def user_holdout_split(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10) -> DataFrame:
    """The rated rows with role 'test' for each user's rows ``start``..``stop`` in log order."""
    return user_holdout(read_rated(spark, data_dir), start, stop).select(*RATING_COLUMNS, "role")


def capped_holdout_split(spark: SparkSession, data_dir: str, start: int = 11, stop: int = 20,
                         max_test: int = 1000) -> DataFrame:
    """As :func:`user_holdout_split`, but only the first ``max_test`` eligible rows of the log go to test."""
    return user_holdout(read_rated(spark, data_dir), start, stop, max_test).select(*RATING_COLUMNS, "role")


# Reference SQL (DuckDB) over ratings, users and rec_requests, for checking the queries above.
RATINGS_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM ratings WHERE rating IS NOT NULL
"""

USERS_BELOW_MIN_RATINGS_SQL = """
SELECT u.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_ratings
FROM (SELECT DISTINCT user_id FROM users) u
LEFT JOIN (SELECT user_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY user_id) c USING (user_id)
WHERE coalesce(c.n, 0) < 20
"""

RESOLVED_REQUESTS_SQL = """
WITH r AS (
    SELECT request_id, target_id,
           CASE WHEN lower(trim(kind, ' ')) IN ('user', 'item') THEN lower(trim(kind, ' ')) END AS kind_norm
    FROM rec_requests
), ids AS (
    SELECT DISTINCT 'user' AS kind_norm, user_id AS target_id FROM ratings WHERE rating IS NOT NULL
    UNION
    SELECT DISTINCT 'item' AS kind_norm, item_id AS target_id FROM ratings WHERE rating IS NOT NULL
)
SELECT r.request_id, r.kind_norm, r.target_id, (i.target_id IS NOT NULL) AS known
FROM r LEFT JOIN ids i ON r.kind_norm = i.kind_norm AND r.target_id = i.target_id
"""

RATING_SPLITS_SQL = """
SELECT seq, user_id, item_id, rating, ts,
       CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT *, CAST(CAST('0x' || substr(md5('42:' || user_id || ':' || item_id), 1, 8) AS BIGINT) AS DOUBLE)
              / 4294967296 AS u
    FROM ratings WHERE rating IS NOT NULL
)
"""

RATING_SPLIT_SIZES_SQL = f"""
SELECT s.split, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN (SELECT split, count(*) AS n FROM ({RATING_SPLITS_SQL}) GROUP BY split) c USING (split)
"""

USER_HOLDOUT_SQL = """
SELECT seq, user_id, item_id, rating, ts, CASE WHEN r BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS role
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS r FROM ratings WHERE rating IS NOT NULL)
"""

CAPPED_USER_HOLDOUT_SQL = """
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS r FROM ratings WHERE rating IS NOT NULL
), e AS (
    SELECT *, (r BETWEEN 11 AND 20) AS eligible FROM p
), g AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY seq) AS g FROM e
)
SELECT seq, user_id, item_id, rating, ts, CASE WHEN eligible AND g <= 1000 THEN 'test' ELSE 'base' END AS role
FROM g
"""
