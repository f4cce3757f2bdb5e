"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The turns that both conversations begin with are the prompt, rendered once.
What follows is rendered for each side, turn by turn, with a mask that is 1 on
the ids a model should learn to write: the assistant's own words and the end of
its turn.

Roles and texts that are missing are equal to each other and rendered as empty.
Equal conversations are all prompt and have empty completions; a missing
conversation is one without turns.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelnet.llm.token_files import slices
from panelnet.llm.tokens import default_tokenizer, encoder
from panelnet.session import ship_package

TURNS = "array<struct<role: string, text: string>>"
START, END = "<|{role}|>\n", "\n<|end|>\n"


def split_pairs(pairs: DataFrame) -> DataFrame:
    """``pair_id`` with the turns of ``prompt``, ``chosen`` and ``rejected``; ``pairs`` has both conversations whole."""
    sides = {c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)).alias(c) for c in ("chosen", "rejected")}
    df = pairs.select("pair_id", *sides.values())
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    common = F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1
    df = df.withColumn("_common", F.least(common, F.size("chosen"), F.size("rejected")).cast("int"))
    rest = lambda c: F.slice(c, F.col("_common") + 1, F.size(c)).alias(c)
    return df.select("pair_id", F.slice("chosen", F.lit(1), F.col("_common")).alias("prompt"), rest("chosen"), rest("rejected"))


def preference_examples(pairs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``pair_id``, ``prompt_ids``, and ids and mask of both completions, from ``pair_id``, ``chosen`` and ``rejected``."""
    ship_package(pairs.sparkSession)
    path = tokenizer or default_tokenizer()

    def rendered(turns: list[dict]) -> tuple[array, list[int]]:
        ids, mask = array("I"), []
        for turn in turns:
            before = len(ids)
            ids.frombytes(encoder(path).encode(START.format(role=turn["role"] or "")))
            mask += [0] * (len(ids) - before)
            before = len(ids)
            ids.frombytes(encoder(path).encode((turn["text"] or "") + END))
            mask += [int(turn["role"] == "assistant")] * (len(ids) - before)
        return ids, mask

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ints = pa.list_(pa.int32())
        for batch in slices(batches, 200):
            sides = [[rendered(turns) for turns in batch.column(c).to_pylist()] for c in ("prompt", "chosen", "rejected")]
            columns = [[ids for ids, _ in sides[0]], *([row[k] for row in side] for side in sides[1:] for k in (0, 1))]
            yield pa.RecordBatch.from_arrays([batch.column("pair_id"), *(pa.array([list(v) for v in c], ints) for c in columns)], names)

    names = ["pair_id", "prompt_ids", "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask"]
    split = split_pairs(pairs)
    schema = f"pair_id {split.schema['pair_id'].dataType.simpleString()}, " + ", ".join(f"{n} array<int>" for n in names[1:])
    return split.mapInArrow(run, schema)
