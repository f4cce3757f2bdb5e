"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before
it kept.  The first four return tables with the columns of ``documents``; the last
returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelnet.llm.decontamination import contamination
from panelnet.llm.near_duplicates import near_duplicates
from panelnet.llm.packing import pack, token_pieces
from panelnet.llm.quality import line_quality
from panelnet.llm.secrets import without_secrets
from panelnet.session import stage


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars``, if ``columns`` has it, as long as ``text`` is now."""
    sized = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs
    return sized.select(columns)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop clutter lines, and documents that are mostly clutter."""
    judged = line_quality(docs).select("*", F.col("quality.kept").alias("_kept")).withColumn("text", F.col("quality.clean_text"))
    return stage(judged.select(*docs.columns, "_kept"), "judged").where("_kept").transform(_with_text, docs.columns)


def deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of each document."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(stage(found.where("n_hit > 0").select("doc_id"), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def secret_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return _with_text(without_secrets(docs), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their sequence of up to 1,024 ids and their place there."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality", quality),
    ("deduplication", deduplication),
    ("decontamination", decontamination),
    ("secret removal", secret_removal),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
