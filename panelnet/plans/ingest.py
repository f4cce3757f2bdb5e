"""Ingest jobs: raw filings and corrections to the corrected panel, with quarantines.

Each job reads the input tables from ``data_dir``, writes what it produces to a
fresh run folder (see ``panelnet.session``) and returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import predicates
from ..sources import corrections as corr
from ..sources import filings
from . import common


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated panel: the latest valid filing per company and year."""
    store = common.run_store(spark, "clean_filings")
    raw = common.table(spark, data_dir, "tax_filings")
    store.write("quarantined_filings", filings.quarantine(raw))
    store.write("panel", filings.clean(raw).repartition("tax_id", "fiscal_year"))
    return store.read("panel")


def quarantined_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw filings whose fiscal year is impossible, one row per filing id."""
    return filings.quarantine(common.table(spark, data_dir, "tax_filings"))


def corrected_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel with every usable correction applied, plus the rejects."""
    store = common.run_store(spark, "corrected_panel")
    panel = common.clean_panel(spark, data_dir)
    raw = common.table(spark, data_dir, "filing_corrections")
    store.write("rejected_corrections", corr.rejected(panel, raw))
    store.write("panel", corr.apply(panel, raw))
    return store.read("panel")


def rejected_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that cannot be applied, each with its first failing reason."""
    return corr.rejected(common.clean_panel(spark, data_dir), common.table(spark, data_dir, "filing_corrections"))


# Tests of the panel selection example: year 2021, large revenue, positive margin, a real sector.
FILTER_TESTS = (("fiscal_year", "==", 2021), ("kpi_01", ">=", 1000), ("kpi_05", ">", 0), ("sector_code", "!=", "0000"))


def filter_rows(spark: SparkSession, data_dir: str, conditions=FILTER_TESTS) -> DataFrame:
    """Panel rows matching an AND of column-versus-literal tests."""
    panel = common.corrected_panel(spark, data_dir)
    return panel.where(predicates.tests(conditions)).select("tax_id", "fiscal_year", "kpi_01", "kpi_05", "sector_code")


def sector_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sector codes with their sizes and whether the sector list knows them."""
    panel = common.corrected_panel(spark, data_dir)
    # The sector list is a fixed reference table of a few dozen rows.
    known = common.table(spark, data_dir, "sectors").select("sector_code").distinct()
    sizes = (
        panel.where(F.col("sector_code").isNotNull())
        .groupBy("sector_code")
        .agg(F.count(F.lit(1)).alias("n_filings"), F.countDistinct("tax_id").alias("n_companies"))
    )
    flagged = sizes.join(F.broadcast(known.withColumn("registered", F.lit(True))), "sector_code", "left")
    return flagged.select(
        "sector_code", "n_filings", "n_companies", F.coalesce(F.col("registered"), F.lit(False)).alias("registered")
    )


# -- reference SQL (DuckDB, input tables registered as views under their names) ----

_NUMERIC = ("company_age", "charter_capital") + tuple(f"kpi_{i:02d}" for i in range(1, 17))
_CLEAN_VALUES = ",\n       ".join(
    f"CASE WHEN isnan({c}) OR {c} IN (1e10, -1010101010) THEN NULL ELSE {c} END AS {c}" for c in _NUMERIC
)

# The latest valid filing per company and year, values cleaned.
CLEAN_FILINGS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tax_id, fiscal_year ORDER BY filed_at DESC, filing_id DESC) AS rn
  FROM tax_filings WHERE fiscal_year BETWEEN 2015 AND 2023
)
SELECT tax_id, fiscal_year, filing_id, filing_kind, timezone('UTC', filed_at) AS filed_at,
       NULLIF(regexp_replace(sector_code, '^\\s+|\\s+$', '', 'g'), '') AS sector_code,
       {_CLEAN_VALUES}
FROM ranked WHERE rn = 1
"""

# Filings with an impossible fiscal year, one row per filing id.
QUARANTINED_FILINGS_SQL = """
SELECT DISTINCT filing_id, tax_id, fiscal_year, timezone('UTC', filed_at) AS filed_at, 'fiscal_year out of range' AS reason
FROM tax_filings WHERE fiscal_year NOT BETWEEN 2015 AND 2023
"""

_TYPED_CORRECTIONS = """
typed AS (
  SELECT *, lower(regexp_replace(kpi_code, '^\\s+|\\s+$', '', 'g')) AS kpi,
         regexp_replace(new_value, '^\\s+|\\s+$', '', 'g') AS txt
  FROM filing_corrections
),
checked AS (
  SELECT *, kpi IN ('kpi_01','kpi_02','kpi_03','kpi_04','kpi_05','kpi_06','kpi_07','kpi_08',
                    'kpi_09','kpi_10','kpi_11','kpi_12','kpi_13','kpi_14','kpi_15','kpi_16') AS kpi_ok,
         coalesce(regexp_full_match(txt, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AS value_ok
  FROM typed
)"""

_CORRECTED_CELLS = ",\n       ".join(
    f"coalesce(w.{k}, p.{k}) AS {k}" for k in (f"kpi_{i:02d}" for i in range(1, 17))
)
_CELL_PIVOT = ",\n         ".join(
    f"max(CASE WHEN kpi = '{k}' THEN value END) AS {k}" for k in (f"kpi_{i:02d}" for i in range(1, 17))
)

# The clean panel with each cell's winning usable correction applied.
CORRECTED_PANEL_SQL = f"""
WITH panel AS ({CLEAN_FILINGS_SQL}),
{_TYPED_CORRECTIONS},
usable AS (
  SELECT c.*, CAST(txt AS DOUBLE) AS value,
         row_number() OVER (PARTITION BY c.tax_id, c.fiscal_year, kpi ORDER BY corrected_at DESC, correction_id DESC) AS rn
  FROM checked c SEMI JOIN panel p ON c.tax_id = p.tax_id AND c.fiscal_year = p.fiscal_year
  WHERE kpi_ok AND value_ok
),
w AS (
  SELECT tax_id, fiscal_year, count(*) AS cells,
         {_CELL_PIVOT}
  FROM usable WHERE rn = 1 GROUP BY tax_id, fiscal_year
)
SELECT p.tax_id, p.fiscal_year, p.filing_id, p.filing_kind, p.filed_at, p.sector_code, p.company_age, p.charter_capital,
       {_CORRECTED_CELLS},
       CAST(coalesce(w.cells, 0) AS INTEGER) AS corrected_cells
FROM panel p LEFT JOIN w ON p.tax_id = w.tax_id AND p.fiscal_year = w.fiscal_year
"""

# Corrections that cannot be applied, with the first failing reason.
REJECTED_CORRECTIONS_SQL = f"""
WITH panel AS ({CLEAN_FILINGS_SQL}),
{_TYPED_CORRECTIONS}
SELECT correction_id, tax_id, fiscal_year,
       CASE WHEN NOT kpi_ok THEN 'unknown kpi_code' WHEN NOT value_ok THEN 'unparsable value' ELSE 'no filing' END AS reason
FROM checked c
WHERE NOT kpi_ok OR NOT value_ok
   OR NOT EXISTS (SELECT 1 FROM panel p WHERE p.tax_id = c.tax_id AND p.fiscal_year = c.fiscal_year)
"""

# The panel selection example.
FILTER_ROWS_SQL = f"""
SELECT tax_id, fiscal_year, kpi_01, kpi_05, sector_code FROM ({CORRECTED_PANEL_SQL})
WHERE fiscal_year = 2021 AND kpi_01 >= 1000 AND kpi_05 > 0 AND sector_code != '0000'
"""

# Distinct sector codes with their sizes and registration.
SECTOR_LEVELS_SQL = f"""
SELECT p.sector_code, count(*) AS n_filings, count(DISTINCT p.tax_id) AS n_companies,
       bool_or(s.sector_code IS NOT NULL) AS registered
FROM ({CORRECTED_PANEL_SQL}) p LEFT JOIN (SELECT DISTINCT sector_code FROM sectors) s ON p.sector_code = s.sector_code
WHERE p.sector_code IS NOT NULL GROUP BY p.sector_code
"""
