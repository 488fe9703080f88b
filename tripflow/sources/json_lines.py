"""Reader for JSON Lines files with no fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.json_values import parse_document
from tripflow.functions.keys import digest
from tripflow.operators.json_tables import DOCUMENT, ROOT_ID


def read_documents(spark: SparkSession, path: str, load_id: int) -> DataFrame:
    """Parse each non-blank ``line`` as JSON (null if malformed) and assign an ID that is unique across loads."""
    lines_df = spark.read.text(path).toDF("line").filter(F.trim("line") != "")
    return lines_df.withColumns(
        {
            ROOT_ID: digest(F.lit(load_id), F.monotonically_increasing_id()),
            DOCUMENT: parse_document(F.col("line")),
        }
    )
