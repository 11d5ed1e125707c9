"""Links between similar sets: shared helpers of the similarity joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_overlap(percent: int, sizes: int) -> int:
    """Shared members that two sets need, given the sum of their sizes."""
    return -(-percent * sizes // (100 + percent))


def unsettled(placed: DataFrame) -> DataFrame:
    """The rows whose key occurs in several components, with its ``main`` one.

    ``placed`` has ``id``, ``key`` and ``component``.
    """
    main = (
        placed.groupBy("key")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.mode("component", deterministic=True).alias("main"),
        )
        .where("low < high")
        .select("key", "main")
    )
    return placed.join(main, "key")


def across(mixed: DataFrame, possible: Column) -> DataFrame:
    """Pair all ids that share a key but not a component, as ``(a, b)``.

    ``mixed`` comes from :func:`unsettled`.  ``possible`` rules out pairs by
    the columns of both rows, ``x`` and ``y``.  Pairs within a component would
    link nothing new, so those outside the main one are paired with all others.
    """
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    return x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
        & possible,
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def sorted_members(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def similar(
    pairs: DataFrame, sets: DataFrame, percent: int, read: Callable[[pa.Buffer], np.ndarray] = sorted_members
) -> DataFrame:
    """Keep pairs ``(a, b)`` whose shared members are ``percent`` of all theirs.

    ``sets`` has ``id`` and the binary ``members``, which ``read`` turns into
    sorted distinct 64-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                x, y = read(left.as_buffer()), read(right.as_buffer())
                need = least_overlap(percent, len(x) + len(y))
                if min(len(x), len(y)) < need:
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")  # merges two sorted runs
                keep.append(int((both[1:] == both[:-1]).sum()) >= need)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    kind = rows.dtypes[0][1]
    return rows.mapInArrow(run, f"a {kind}, b {kind}")
