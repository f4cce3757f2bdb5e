"""The normal law of a network's node given whatever evidence each row has.

The law's mean is linear in the evidence that is there, and its variance depends only
on which evidence is missing.  So one set of coefficients is worked out for each
pattern of missing values that occurs, in tasks, and joined to the rows by pattern.
The patterns are few against the rows, and Spark broadcasts their table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, stage
from .gaussian import JointNormal

LAW_SCHEMA = "mask BIGINT, node STRING, intercept DOUBLE, slopes ARRAY<DOUBLE>, sd DOUBLE"


def missing_mask(evidence: Sequence[str]) -> Column:
    """Bit i set when ``evidence[i]`` is null."""
    mask = F.lit(0).cast("long")
    for i, c in enumerate(evidence):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return mask


def laws(masks: DataFrame, joint: JointNormal, targets: Sequence[str], evidence: Sequence[str]) -> DataFrame:
    """For each distinct ``mask`` and target: ``mean = intercept + slopes . evidence`` (slope 0 where missing) and the sd."""
    ship_package(masks.sparkSession)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for mask in pdf["mask"]:
                present = [e for i, e in enumerate(evidence) if not int(mask) >> i & 1]
                for t in targets:
                    a, b, var = joint.condition(t, present)
                    slopes = dict(zip(present, map(float, b)))
                    rows.append((int(mask), t, a, [slopes.get(e, 0.0) for e in evidence], float(np.sqrt(var))))
            yield pd.DataFrame(rows, columns=["mask", "node", "intercept", "slopes", "sd"])

    parts = int(masks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage(masks.select("mask").distinct().repartition(parts, "mask").mapInPandas(solve, LAW_SCHEMA), "laws")


def law_mean(evidence: Sequence[str]) -> Column:
    """The mean of a row joined with its law; missing evidence adds nothing."""
    terms = [F.col("slopes")[i] * F.coalesce(F.col(e), F.lit(0.0)) for i, e in enumerate(evidence)]
    return sum(terms, F.col("intercept"))
