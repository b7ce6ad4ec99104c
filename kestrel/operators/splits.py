"""Data-set splits: hashed random splits, log-order folds and per-user holdouts.

All splits keep every input row with its values unchanged and add one label column. None
depends on partitioning: random splits hash the row key, and the log-order splits number
rows by ``seq`` with :mod:`kestrel.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import DEFAULT_SEED, TRAIN_CUT, VALIDATION_CUT, split_name, split_uniform
from kestrel.operators.ordering import contiguous_blocks, first_rows
from kestrel.session import shared_folder

SPLITS = ["train", "validation", "test"]
# Per-user holdout presets: name → (first, last) 1-based position of a user's test rows.
HOLDOUT_PRESETS = {"ua": (1, 10), "ub": (11, 20)}
HOLDOUT_CAP = 100_000
# Most test keys that are sent to every task.
BROADCAST_KEYS = 1_000_000
N_FOLDS = 5


def random_split(
    df: DataFrame,
    keys: list[str],
    split_col: str = "split",
    seed: int = DEFAULT_SEED,
    train_cut: float = TRAIN_CUT,
    validation_cut: float = VALIDATION_CUT,
) -> DataFrame:
    """Adds ``split_col``: 'train' (about 80 %), 'validation' (10 %) or 'test' (10 %).

    The split is a function of the key columns alone (see ``split_uniform``), so all rows of
    one key land together and the result ignores row order and partitioning.
    """
    u = split_uniform(*keys, seed=seed)
    return df.withColumn(split_col, split_name(u, train_cut, validation_cut))


def split_sizes(split_rows: DataFrame, split_col: str = "split") -> DataFrame:
    """Exactly one row per split name with its row count, 0 for an empty split."""
    spark = split_rows.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], f"{split_col} string")
    counts = split_rows.groupBy(split_col).agg(F.count(F.lit(1)).alias("n_rows"))
    return names.join(F.broadcast(counts), split_col, "left").select(
        split_col, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def kfold_blocks(rows: DataFrame, k: int = N_FOLDS, order_col: str = "seq") -> DataFrame:
    """Adds ``block`` 1..k: contiguous blocks of the rows in ``order_col`` order.

    With n rows and 1-based position pos, block = floor((pos - 1) * k / n) + 1, so the
    blocks differ in size by at most one row.
    """
    blocked, _ = contiguous_blocks(rows, k, order_col, "block")
    return blocked


def kfold_roles(blocked: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """k rows per input row, one per fold: role 'test' in its own block's fold, else 'base'."""
    return (
        blocked.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("role", F.when(F.col("block") == F.col("fold"), "test").otherwise("base"))
        .drop("block")
    )


def first_rows_per_user(rows: DataFrame, stop: int, order_col: str = "seq") -> DataFrame:
    """The first ``stop`` rows of each user in ``order_col`` order, with r their position.

    The filter on ``row_number`` lets Spark keep only ``stop`` rows per user in each task
    before the shuffle, so a user with a huge share of the log never lands whole in one task.
    """
    w = Window.partitionBy("user_id").orderBy(order_col)
    return (
        rows.select("user_id", order_col)
        .withColumn("r", F.row_number().over(w))
        .filter(F.col("r") <= stop)
    )


def tag_test_copies(rows: DataFrame, test_keys: DataFrame, role_col: str = "role", order_col: str = "seq",
                    few: bool = False) -> DataFrame:
    """Marks as test the number of copies of each ``order_col`` value given in ``test_keys``.

    Rows sharing an order value are identical copies; when only some of them are test rows,
    which ones does not matter, so copies are numbered and the first ones are marked. Only
    rows that match a test key are numbered: the rest of the log is labelled 'base' where it
    lies, without being shuffled if the test keys are ``few`` and can be sent to every task.
    """
    per_key = test_keys.groupBy(order_col).agg(F.count(F.lit(1)).alias("_n_test"))
    per_key = F.broadcast(per_key) if few else per_key
    joined = rows.join(per_key, order_col, "left")
    copy_no = F.row_number().over(Window.partitionBy(order_col).orderBy(order_col))
    matched = (
        joined.filter(F.col("_n_test").isNotNull())
        .withColumn(role_col, F.when(copy_no <= F.col("_n_test"), "test").otherwise("base"))
    )
    unmatched = joined.filter(F.col("_n_test").isNull()).withColumn(role_col, F.lit("base"))
    return matched.unionByName(unmatched).drop("_n_test")


def user_holdout(
    rows: DataFrame,
    start: int,
    stop: int,
    max_test: int = 0,
    role_col: str = "role",
    order_col: str = "seq",
) -> DataFrame:
    """Adds ``role_col``: each user's rows ``start`` to ``stop`` (1-based, in log order) are 'test'.

    Repeated rows count separately. With ``max_test > 0`` only the first ``max_test``
    eligible rows of the whole log, in log order, become test rows; later eligible rows stay
    in base. A user with fewer than ``stop`` rows may be all test.
    """
    eligible = first_rows_per_user(rows, stop, order_col).filter(F.col("r") >= start)
    if max_test > 0:
        # At most stop - start + 1 rows per user: small next to the log. It is read in several
        # passes to find where the cap falls, so it is written to the shared folder once.
        shared_folder(rows.sparkSession)
        eligible = eligible.select(order_col).checkpoint()
        eligible = first_rows(eligible, max_test, order_col, "_first").filter(F.col("_first"))
    return tag_test_copies(rows, eligible.select(order_col), role_col, order_col, 0 < max_test <= BROADCAST_KEYS)
