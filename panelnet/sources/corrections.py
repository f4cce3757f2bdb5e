"""Corrections of single indicator cells, typed and upserted into the clean panel.

A correction is usable when its indicator code names an indicator, its value is
a whole decimal number, and its company and year have a panel row.  Per cell the
latest usable correction wins (ties: larger correction id), chosen by a
``max(struct(...))`` aggregate that combines map-side.  The winners of one panel
row (at most one per indicator) are gathered into a small map, and those of one
company are joined to its rows, so a panel that is partitioned by company is not
shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import KPI_COLUMNS
from .filings import validate_schema

RAW_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("kpi_code", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("corrected_at", T.TimestampType()),
        T.StructField("entered_by", T.StringType()),
    ]
)

# A whole decimal number: optional sign, digits, optional point with digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

REASON_KPI = "unknown kpi_code"
REASON_VALUE = "unparsable value"
REASON_FILING = "no filing"


def typed(corrections: DataFrame, kpis=KPI_COLUMNS) -> DataFrame:
    """Add ``kpi`` (normalised code or null), ``value`` (double or null) and ``reason``
    (first failing syntactic check, or null)."""
    corrections = validate_schema(corrections, RAW_CORRECTIONS_SCHEMA, "filing_corrections")
    code = F.lower(F.regexp_replace(F.col("kpi_code"), r"^\s+|\s+$", ""))
    text = F.regexp_replace(F.col("new_value"), r"^\s+|\s+$", "")
    kpi_ok = code.isin(*kpis)
    value_ok = text.isNotNull() & text.rlike(DECIMAL_PATTERN)
    return corrections.select(
        "*",
        F.when(kpi_ok, code).alias("kpi"),
        F.when(value_ok, text.try_cast("double")).alias("value"),
        F.when(~kpi_ok, F.lit(REASON_KPI))
        .when(~value_ok, F.lit(REASON_VALUE))
        .alias("reason"),
    )


def winning_cells(typed_corrections: DataFrame) -> DataFrame:
    """Per (tax_id, fiscal_year): a map from indicator to its winning corrected value.

    The first aggregate picks each cell's winner and combines map-side; the
    second gathers at most one entry per indicator for each panel row.
    """
    usable = typed_corrections.where(F.col("reason").isNull())
    cells = usable.groupBy("tax_id", "fiscal_year", "kpi").agg(
        F.max(F.struct("corrected_at", "correction_id", "value")).alias("w")
    )
    return cells.groupBy("tax_id", "fiscal_year").agg(
        F.map_from_entries(F.collect_list(F.struct("kpi", F.col("w.value")))).alias("_fixes")
    )


def apply(panel: DataFrame, corrections: DataFrame, kpis=KPI_COLUMNS) -> DataFrame:
    """The panel with each corrected cell replaced and ``corrected_cells`` counted."""
    winners = winning_cells(typed(corrections, kpis)).where(F.col("fiscal_year").isNotNull())
    years = winners.groupBy("tax_id").agg(F.map_from_entries(F.collect_list(F.struct("fiscal_year", "_fixes"))).alias("_years"))
    joined = panel.join(years, "tax_id", "left").withColumn("_fixes", F.try_element_at("_years", "fiscal_year"))
    fix = F.col("_fixes")
    out = [
        F.coalesce(F.try_element_at(fix, F.lit(c)), F.col(c)).alias(c) if c in kpis else F.col(c)
        for c in panel.columns
    ]
    cells = F.coalesce(F.size(fix), F.lit(0)).cast("int")
    return joined.select(*out, F.when(fix.isNull(), F.lit(0)).otherwise(cells).alias("corrected_cells"))


def rejected(panel: DataFrame, corrections: DataFrame, kpis=KPI_COLUMNS) -> DataFrame:
    """Corrections that cannot be applied, with the first reason that rejects each."""
    t = typed(corrections, kpis)
    keys = panel.select("tax_id", "fiscal_year")
    syntactic = t.where(F.col("reason").isNotNull()).select(
        "correction_id", "tax_id", "fiscal_year", "reason"
    )
    orphan = (
        t.where(F.col("reason").isNull())
        .join(keys, ["tax_id", "fiscal_year"], "left_anti")
        .select("correction_id", "tax_id", "fiscal_year", F.lit(REASON_FILING).alias("reason"))
    )
    return syntactic.unionByName(orphan)
