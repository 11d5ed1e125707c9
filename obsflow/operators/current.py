"""Current values: the latest valid landing of every series and date.

The same series and date recur across landing batches: re-fetches repeat
them, revisions change them and duplicate landings copy them.  The current
value of a key is taken from its valid row with the greatest ordering tuple,
by default (landed_at, batch_id, line_no).  This is one aggregation on the
key, with partial aggregation before the shuffle, so duplicate landings of a
hot series are collapsed on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.silver import type_observations, valid_rows

KEY = ("series_code", "obs_date")
LANDING_ORDER = ("landed_at", "batch_id", "line_no")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key holding ``order`` and ``carry`` columns of its greatest ``order`` tuple."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry]))
    aggs = [best.alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    extra = [count_as] if count_as else []
    return df.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in (*carry, *order)], *extra
    )


def current_values(typed: DataFrame, with_count: bool = False) -> DataFrame:
    """Current (series_code, obs_date, value) with the landed_at, batch_id and line_no chosen.

    ``typed`` holds Silver columns.  With ``with_count`` the number of valid
    rows of the key, repeats included, is added as ``n_valid``.
    """
    return latest_per_key(
        valid_rows(typed),
        KEY,
        LANDING_ORDER,
        ("value",),
        count_as="n_valid" if with_count else None,
    )


def current_from_raw(raw: DataFrame, with_count: bool = False) -> DataFrame:
    """Current values straight from landed raw rows (typing included)."""
    typed = type_observations(raw.select("series_code", "data", "valor", *LANDING_ORDER))
    return current_values(typed, with_count=with_count)
