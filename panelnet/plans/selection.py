"""Report selections through row predicates that Catalyst evaluates in the scan's
projection: ranges, bands around reported values, and a sector's code band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import predicates
from ..operators import encoding
from . import common, features

# Tiny tax payable, or a huge operating loss.
SUSPICIOUS_RANGES = (("kpi_03_2", 0.0, 10.0), ("kpi_04_2", -1e13, -1e6))
# Revenue around 10,000, tax at most 100, headcount at least 5.
BAND_TESTS = (("kpi_01_2", predicates.AROUND, 10000.0), ("kpi_03_2", predicates.LOWER, 100.0), ("kpi_14_2", predicates.UPPER, 5.0))


def reports_in_ranges(spark: SparkSession, data_dir: str, ranges=SUSPICIOUS_RANGES) -> DataFrame:
    """Reports with any listed indicator inside its closed range."""
    reports = common.report_windows(spark, data_dir)
    return reports.where(predicates.any_in_ranges(ranges)).select("report_id", *[c for c, _, _ in ranges])


def reports_near_values(spark: SparkSession, data_dir: str, bands=BAND_TESTS) -> DataFrame:
    """Reports passing every band test: around a value, at most, at least."""
    reports = common.report_windows(spark, data_dir)
    return reports.where(predicates.all_bands(bands)).select("report_id", *[c for c, _, _ in bands])


def largest_sector(complete: DataFrame) -> str | None:
    """The sector with the most complete windows (ties: smallest code as text)."""
    row = (
        complete.where(F.col("sector_code").isNotNull())
        .groupBy("sector_code").count()
        .orderBy(F.col("count").desc(), F.col("sector_code"))
        .first()
    )
    return row.sector_code if row else None


def sector_band_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training windows of the largest sector, selected through its numeric code band."""
    training = features.training_windows(spark, data_dir)
    dictionary = features.sector_dictionary(training)
    sector = largest_sector(training)
    if sector is None:
        return training.select("report_id", "sector_code").limit(0)
    code = dictionary.where(F.col("level") == sector).first().code
    band = predicates.code_band("_code", code, 0.5)
    return encoding.with_code(training, dictionary, "sector_code", "_code").where(band).select("report_id", "sector_code")


# -- reference SQL (DuckDB, input tables registered as views under their names) ----

# Reports with tiny tax or a huge loss.
REPORTS_IN_RANGES_SQL = f"""
SELECT report_id, kpi_03_2, kpi_04_2 FROM ({features.REPORT_WINDOWS_SQL})
WHERE kpi_03_2 BETWEEN 0 AND 10 OR kpi_04_2 BETWEEN -1e13 AND -1e6
"""

# Reports passing every band test.
REPORTS_NEAR_VALUES_SQL = f"""
SELECT report_id, kpi_01_2, kpi_03_2, kpi_14_2 FROM ({features.REPORT_WINDOWS_SQL})
WHERE kpi_01_2 BETWEEN 9500 AND 10500 AND kpi_03_2 <= 100 AND kpi_14_2 >= 5
"""
