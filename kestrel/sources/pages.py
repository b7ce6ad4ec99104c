"""Raw page records: quotes are data, removed after the fields are separated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kestrel.functions.fields import strip_quotes


def read_page_records(spark, path: str) -> DataFrame:
    """Raw tab-separated page records with a header line in every file, all fields as strings.

    Fields are separated at every tab with no quote handling, so quotes stay part of the
    values (remove them with :func:`unquoted`). Empty fields become null.
    """
    return spark.read.csv(path, sep="\t", header=True, quote="", escape="", inferSchema=False)


def unquoted(pages: DataFrame) -> DataFrame:
    """Every string column with all '"' characters deleted; nothing else changes."""
    return pages.select(
        *[
            strip_quotes(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in pages.schema.fields
        ]
    )
