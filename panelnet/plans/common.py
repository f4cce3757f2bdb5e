"""Shared stages of the jobs: the corrected panel and its windows.

Every job takes the folder of input tables and builds what it needs lazily; a
job that needs the same intermediate twice either checkpoints it to the shared
checkpoint folder or writes it as a stage table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import windows as win
from ..session import new_run_dir
from ..sources import corrections as corr
from ..sources import filings
from ..sources.store import TableStore
from ..spec import FILINGS_SPEC, PanelSpec

SPEC = FILINGS_SPEC


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return filings.read_table(spark, data_dir, name)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.clean(table(spark, data_dir, "tax_filings"))


def corrected_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.apply(clean_panel(spark, data_dir), table(spark, data_dir, "filing_corrections"))


def all_windows(spark: SparkSession, data_dir: str, spec: PanelSpec = SPEC) -> DataFrame:
    """Report windows with the internal completeness flag."""
    return win.build(corrected_panel(spark, data_dir), spec)


def report_windows(spark: SparkSession, data_dir: str, spec: PanelSpec = SPEC) -> DataFrame:
    return win.report_windows(corrected_panel(spark, data_dir), spec)


def complete_windows(spark: SparkSession, data_dir: str, spec: PanelSpec = SPEC) -> DataFrame:
    return win.complete_windows(corrected_panel(spark, data_dir), spec)


def run_store(spark: SparkSession, job: str) -> TableStore:
    """A table store in a fresh run folder of ``job``."""
    return TableStore(spark, new_run_dir(spark, job))
