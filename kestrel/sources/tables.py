"""Readers of the stored tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import table_path

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job writes part by part; empty while nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rated(ratings: DataFrame) -> DataFrame:
    """Rating-log rows that carry a rating; repeated rows and out-of-range values stay."""
    return ratings.filter(F.col("rating").isNotNull())


def read_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log's rows with a non-null rating: seq, user_id, item_id, rating, ts."""
    return rated(read_table(spark, data_dir, "ratings")).select(
        "seq", "user_id", "item_id", "rating", "ts"
    )


def page_fields(pages: DataFrame) -> list[str]:
    """Numeric fields of a page table: every column after the category up to the label.

    The width follows the table rather than a fixed count, so a record layout with more or
    fewer numeric fields still works.
    """
    cols = pages.columns
    start = cols.index("alchemy_category") + 1
    stop = cols.index("label") if "label" in cols else len(cols)
    return cols[start:stop]
