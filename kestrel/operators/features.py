"""Page features for the evergreen classifier.

Features are a full-width one-hot block for the page category (no column dropped) followed
by the numeric fields, with the missing mark '?' read as 0.0. The category dictionary is
built from the labelled pages, with quotes removed, indexed in code-point order; '?' is an
ordinary category. Every feature is continuous: the vector carries no categorical metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.fields import imputed_number, strip_quotes
from kestrel.operators.ordering import dense_index
from kestrel.sources.tables import page_fields, read_written

# Largest dictionary joined by broadcast; a bigger one is joined by shuffle.
BROADCAST_DICTIONARY_LIMIT = 100_000


def category_dictionary(pages: DataFrame) -> DataFrame:
    """category, category_idx over the distinct unquoted categories of labelled pages."""
    cats = pages.filter(F.col("label").isNotNull()).select(strip_quotes(F.col("alchemy_category")).alias("category"))
    return dense_index(cats, "category", "category_idx")


def read_dictionary(spark: SparkSession, dictionary_dir: str, version: int | None = None) -> DataFrame:
    """category, category_idx, version: the saved dictionary, or as it was at an earlier ``version``."""
    entries = read_written(spark, dictionary_dir, "category string, category_idx int, version int")
    return entries if version is None else entries.filter(F.col("version") <= version)


def add_categories(pages: DataFrame, dictionary_dir: str, version: int) -> DataFrame:
    """Adds the categories of labelled ``pages`` that the saved dictionary lacks, and returns it.

    New ones get the next free indexes, in code-point order. Entries are only ever added, those of each
    version in a folder of their own, so earlier versions stay readable beside the trees that were
    trained with them. Adding the same pages again changes nothing.
    """
    known = read_dictionary(pages.sparkSession, dictionary_dir)
    new = category_dictionary(pages).join(known.select("category"), "category", "left_anti")
    numbered = dense_index(new, "category", "category_idx").withColumn("category_idx", F.col("category_idx") + known.count())
    numbered.write.mode("append").parquet(f"{dictionary_dir.rstrip('/')}/version={version}")
    return read_dictionary(pages.sparkSession, dictionary_dir)


def numeric_block(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """urlid, numeric: the numeric fields as an array of doubles in table column order."""
    fields = page_fields(pages) if fields is None else fields
    return pages.select("urlid", F.array(*[imputed_number(F.col(f), f) for f in fields]).alias("numeric"))


def _with_category_index(pages: DataFrame, dictionary: DataFrame, n_categories: int) -> DataFrame:
    d = F.broadcast(dictionary) if n_categories <= BROADCAST_DICTIONARY_LIMIT else dictionary
    keyed = pages.withColumn("category", strip_quotes(F.col("alchemy_category")))
    joined = keyed.join(d, "category", "left")
    missing = F.raise_error(F.concat(F.lit("category not in the dictionary: "), F.col("category")))
    return joined.withColumn(
        "category_idx", F.when(F.col("category_idx").isNull(), missing.cast("int")).otherwise(F.col("category_idx"))
    )


def _one_hot(n_categories: int):
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_categories - 1)),
        lambda i: F.when(i == F.col("category_idx"), F.lit(1.0)).otherwise(F.lit(0.0)),
    ) if n_categories > 0 else F.array().cast("array<double>")


def one_hot_category(pages: DataFrame, dictionary: DataFrame, n_categories: int | None = None) -> DataFrame:
    """urlid, category, one_hot; a page whose category is not in the dictionary fails the job."""
    n = dictionary.count() if n_categories is None else n_categories
    indexed = _with_category_index(pages, dictionary, n)
    return indexed.select("urlid", "category", _one_hot(n).alias("one_hot"))


def assemble_features(pages: DataFrame, dictionary: DataFrame, n_categories: int | None = None,
                      fields: list[str] | None = None) -> DataFrame:
    """urlid, url (unquoted), label (double, null for pages to score), features array<double>."""
    n = dictionary.count() if n_categories is None else n_categories
    fields = page_fields(pages) if fields is None else fields
    indexed = _with_category_index(pages, dictionary, n)
    numeric = F.array(*[imputed_number(F.col(f), f) for f in fields])
    return indexed.select(
        "urlid",
        strip_quotes(F.col("url")).alias("url"),
        strip_quotes(F.col("label")).cast("double").alias("label"),
        F.concat(_one_hot(n), numeric).alias("features"),
    )
