"""Ingest of raw yearly filings into a clean panel keyed by entity and period.

Raw filings arrive dirty: loaded twice, amended, out of order, with mistyped
years, sentinel codes for missing values and padded sector codes.  ``clean``
keeps, per company and year, the latest valid filing.  The choice is an
aggregate, ``max(struct(filed_at, filing_id, ...))``, so Spark combines it
map-side before the shuffle: a company with a huge number of re-filings costs
one small buffer per task, never one hot task.  One aggregate per company holds
all its years, so the panel comes partitioned by company, and what works on
whole companies next, such as corrections and windows, needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import FIRST_YEAR, KPI_COLUMNS, LAST_YEAR, null_if_missing

RAW_FILINGS_SCHEMA = T.StructType(
    [
        T.StructField("filing_id", T.LongType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("filing_kind", T.StringType()),
        T.StructField("filed_at", T.TimestampType()),
        T.StructField("sector_code", T.StringType()),
        T.StructField("company_age", T.DoubleType()),
        T.StructField("charter_capital", T.DoubleType()),
    ]
    + [T.StructField(k, T.DoubleType()) for k in KPI_COLUMNS]
)

NUMERIC_VALUE_COLUMNS = ("company_age", "charter_capital") + KPI_COLUMNS

PANEL_COLUMNS = [
    "tax_id",
    "fiscal_year",
    "filing_id",
    "filing_kind",
    "filed_at",
    "sector_code",
    *NUMERIC_VALUE_COLUMNS,
]

QUARANTINE_REASON = "fiscal_year out of range"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def validate_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Raise unless every expected column is present with the expected type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType and not (
            isinstance(field.dataType, T.TimestampType)
            and isinstance(actual[field.name], T.TimestampNTZType)
        ):
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match its schema: " + "; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in expected.fields])


def valid_year(col: str = "fiscal_year", first: int = FIRST_YEAR, last: int = LAST_YEAR):
    return F.col(col).between(first, last)


def trim_code(col: str):
    """Strip surrounding white space; an empty code is missing."""
    stripped = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def clean(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """One row per (tax_id, fiscal_year): the latest valid filing, values cleaned."""
    raw = validate_schema(raw, RAW_FILINGS_SCHEMA, "tax_filings")
    payload = [c for c in PANEL_COLUMNS if c not in ("tax_id", "fiscal_year", "filed_at", "filing_id")]
    filing = F.struct("filed_at", "filing_id", *payload)
    years = range(first, last + 1)
    companies = (
        raw.where(valid_year("fiscal_year", first, last))
        .groupBy("tax_id")
        .agg(*[F.max(F.when(F.col("fiscal_year") == y, filing)).alias(f"f_{y}") for y in years])
    )
    each = F.array(*[F.struct(F.lit(y).alias("fiscal_year"), F.col(f"f_{y}").alias("f")) for y in years])
    latest = companies.select("tax_id", F.inline(each)).where(F.col("f").isNotNull())
    return latest.select(
        "tax_id",
        "fiscal_year",
        F.col("f.filing_id").alias("filing_id"),
        F.col("f.filing_kind").alias("filing_kind"),
        F.col("f.filed_at").alias("filed_at"),
        trim_code("f.sector_code").alias("sector_code"),
        *[null_if_missing(F.col(f"f.{c}")).alias(c) for c in NUMERIC_VALUE_COLUMNS],
    )


def quarantine(raw: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Filings whose fiscal year is impossible, one row per filing id."""
    raw = validate_schema(raw, RAW_FILINGS_SCHEMA, "tax_filings")
    bad = raw.where(~valid_year("fiscal_year", first, last))
    # Rows sharing a filing_id are copies, so any representative will do; max keeps it deterministic.
    return (
        bad.groupBy("filing_id")
        .agg(F.max(F.struct("tax_id", "fiscal_year", "filed_at")).alias("f"))
        .select(
            "filing_id",
            F.col("f.tax_id").alias("tax_id"),
            F.col("f.fiscal_year").alias("fiscal_year"),
            F.col("f.filed_at").alias("filed_at"),
            F.lit(QUARANTINE_REASON).alias("reason"),
        )
    )
