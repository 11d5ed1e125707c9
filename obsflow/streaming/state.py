"""The state function of revision alerts, for ``applyInPandasWithState``.

A group is one observation, a series and a date.  Its state holds the records
that have carried it, so no series fills one state row however long it is.
Times are microseconds since 1970, free of any session time zone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T

ALERT_STATE = T.StructType(
    [
        T.StructField("ats", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.LongType())),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("emitted", T.ArrayType(T.DoubleType())),
    ]
)

ALERT_CHANGES = T.StructType(
    [
        T.StructField("series_code", T.LongType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("old_value", T.DoubleType()),
        T.StructField("new_value", T.DoubleType()),
        T.StructField("requested_micros", T.LongType()),
        T.StructField("is_alert", T.BooleanType()),
    ]
)

_NONE = float("nan")


def update_revision_alerts(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Find the alerts of one (series_code, obs_date) again after new records arrive.

    Records are ordered by (requested_micros, response_id, position); a record
    is an alert when its value differs from that of the one before.  A late
    record can create or cancel alerts of records already emitted, so records whose
    alert changed are emitted again, with ``is_alert`` false for a cancelled
    one.  ``emitted`` remembers each record's last emitted old value (NaN for none).
    """
    history = {}
    if state.exists:
        for at, response, position, value, emitted in zip(*state.get, strict=True):
            history[int(at), int(response), int(position)] = [float(value), float(emitted)]
    for batch in batches:
        columns = (batch[c] for c in ("requested_micros", "response_id", "position", "value"))
        for at, response, position, value in zip(*columns, strict=True):
            history.setdefault((int(at), int(response), int(position)), [float(value), _NONE])
    order = sorted(history)
    changes = []
    before = None
    for record in order:
        value, emitted = history[record]
        old = before if before is not None and before != value else _NONE
        if old != emitted and not (old != old and emitted != emitted):
            changes.append((*key, *record[1:], None if old != old else old, value, record[0], old == old))
            history[record][1] = old
        before = value
    rows = [(*record, *history[record]) for record in order]
    state.update(tuple(list(column) for column in zip(*rows, strict=True)))
    if changes:
        found = pd.DataFrame(changes, columns=ALERT_CHANGES.fieldNames())
        yield found.astype({"position": "int32", "old_value": "Float64"})
