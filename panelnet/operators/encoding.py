"""Dictionaries that turn categories into numeric nodes.

Levels are the distinct values of a column, ordered as text (byte order) and
numbered from 1.  They are ordered in ranges, so a category may have any number of
them, and the dictionary is joined to the rows that it encodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .reports import global_rank

DICTIONARY_SCHEMA = "node STRING, level STRING, code INT"


def fit_levels(df: DataFrame, column: str) -> DataFrame:
    """``(node, level, code)``: 1-based rank of each distinct non-null value as text."""
    levels = df.select(F.col(column).cast("string").alias("level")).where(F.col("level").isNotNull()).distinct()
    ranked = global_rank(levels, ["level"], "code")
    return ranked.select(F.lit(column).alias("node"), "level", F.col("code").cast("int").alias("code"))


def fit_dense_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Dense rank of each column's values in their natural order, per column.

    One scan: every batch of rows gives the different values of each column, which
    are made distinct before the small per-column ranking.
    """
    value = df.select(F.array(*columns)).schema[0].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [batch.column(c).unique() for c in columns]
            nodes = pa.array(columns).take(pa.array(np.repeat(np.arange(len(columns)), [len(f) for f in found])))
            yield pa.RecordBatch.from_arrays([nodes, pa.concat_arrays(found)], ["node", "value"])

    found = df.select(*[F.col(c).cast(value).alias(c) for c in columns]).mapInArrow(run, f"node string, value {value.simpleString()}")
    return found.where(F.col("value").isNotNull()).distinct().select(
        "node",
        F.col("value").cast("string").alias("level"),
        F.dense_rank().over(Window.partitionBy("node").orderBy("value")).cast("int").alias("code"),
    )


def collect(dictionary: DataFrame) -> dict[str, dict[str, int]]:
    """The codes of each node's bin labels, of which there are only as many as bins."""
    out: dict[str, dict[str, int]] = {}
    for r in dictionary.collect():
        out.setdefault(r.node, {})[r.level] = r.code
    return out


def encode_labels(df: DataFrame, dictionaries: dict[str, dict[str, int]]) -> DataFrame:
    """Replace each column of bin labels by the labels' codes, NULL for a label without one."""
    columns, coded = df.columns, {c for c in df.columns if dictionaries.get(c)}
    schema = T.StructType([T.StructField(f.name, T.IntegerType()) if f.name in coded else f for f in df.schema])

    def codes(labels: pa.Array, dictionary: dict[str, int]) -> pa.Array:
        return pa.array(dictionary.values(), pa.int32()).take(pc.index_in(labels, pa.array(dictionary, labels.type)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([codes(batch.column(c), dictionaries[c]) if c in coded else batch.column(c) for c in columns], columns)

    return df.select(*[F.col(c).cast("string").alias(c) if c in coded else F.col(c) for c in columns]).mapInArrow(run, schema)


def with_code(df: DataFrame, dictionary: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the code of ``column``'s value as ``name``, NULL for a level the dictionary lacks.

    The dictionary is joined whatever its size, so a category can have any number
    of levels; Spark broadcasts it when it is small.
    """
    levels = dictionary.where(F.col("node") == column).select(F.col("level").alias("_level"), F.col("code").alias(name))
    return df.join(levels, F.col(column).cast("string") == F.col("_level"), "left").drop("_level")


def encode(df: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each of the category ``columns`` by its code."""
    for column in columns:
        coded = with_code(df, dictionary, column, "_code")
        df = coded.select(*[F.col("_code").alias(c) if c == column else F.col(c) for c in df.columns])
    return df
