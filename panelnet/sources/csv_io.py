"""Headed CSV files: analyst arc lists and exported tables.

CSV is always read with an explicit schema -- never inferred -- and missing
values are written and read as ``NA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# White space around a value is part of it.
KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {"header": "true", "nullValue": "NA", "emptyValue": "", **KEEP_SPACE}

ARC_SCHEMA = T.StructType([T.StructField("from", T.StringType()), T.StructField("to", T.StringType())])


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**KEEP_SPACE)
        .option("header", "true")
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write(df: DataFrame, path: str) -> None:
    writer = df.write.mode("errorifexists")
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_arcs(spark: SparkSession, path: str) -> DataFrame:
    """An arc list with a ``from,to`` header, as ``(src, dst)``."""
    df = read(spark, path, ARC_SCHEMA)
    return df.selectExpr("`from` AS src", "`to` AS dst")
