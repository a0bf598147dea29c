"""Streaming model monitoring: rolling metrics and ADWIN per model version.

Scored, labelled facts arrive as a stream.  Rows are grouped by model version
and ``applyInPandasWithState`` keeps, per version, the last 500 (label,
prediction) pairs, the count of rows seen and the ADWIN detector, so each
micro-batch continues exactly where the previous one stopped.  Within a
micro-batch rows are taken in (tx_id, ingested_at) order; across
micro-batches in arrival order.  Pending or unscored rows update nothing.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerwatch.operators.adwin import Adwin
from ledgerwatch.session import ship_package

WINDOW_ROWS = 500
BURN_IN = 100
OUTPUT_SCHEMA = ("model_version string, ordinal long, tx_id long, step_number int, accuracy double, f1 double, "
                 "drift_detected boolean")
STATE_SCHEMA = "state string"


def _monitor(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        saved = json.loads(state.get[0])
        window, seen, detector = saved["window"], saved["seen"], Adwin.from_state(saved["detector"])
    else:
        window, seen, detector = [], 0, Adwin()
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["tx_id", "ingested_at"], kind="stable")
    window = deque(tuple(pair) for pair in window)
    # Running counts over the window: correct, true positives, labels 1, predictions 1.
    counts = [sum(1 for y, p in window if y == p), sum(1 for y, p in window if y == 1 and p == 1),
              sum(1 for y, _ in window if y == 1), sum(1 for _, p in window if p == 1)]

    def shift(pair, sign):
        y, p = pair
        counts[0] += sign * (y == p)
        counts[1] += sign * (y == 1 and p == 1)
        counts[2] += sign * (y == 1)
        counts[3] += sign * (p == 1)

    out = []
    for tx_id, step, label, pred in zip(rows["tx_id"], rows["step_number"], rows["is_fraud_actual"],
                                        rows["is_fraud_pred"]):
        seen += 1
        pair = (int(label), int(pred))
        window.append(pair)
        shift(pair, 1)
        if len(window) > WINDOW_ROWS:
            shift(window.popleft(), -1)
        positives = counts[2] + counts[3]
        fired = detector.update(float(label != pred)) and detector.updates > BURN_IN
        out.append((key[0], seen, int(tx_id), int(step), counts[0] / len(window),
                    2.0 * counts[1] / positives if positives else 0.0, bool(fired)))
    state.update((json.dumps({"window": list(window), "seen": seen, "detector": detector.to_state()}),))
    yield pd.DataFrame(out, columns=["model_version", "ordinal", "tx_id", "step_number", "accuracy", "f1",
                                     "drift_detected"])


def monitor_stream(facts: DataFrame) -> DataFrame:
    """Per labelled scored row: its ordinal in its version, rolling accuracy and F1, and whether ADWIN fired."""
    ship_package(facts.sparkSession)
    scored = facts.where(F.col("model_version").isNotNull() & F.col("is_fraud_actual").isNotNull()
                         & F.col("is_fraud_pred").isNotNull())
    return (scored.select("model_version", "tx_id", "ingested_at", "step_number", "is_fraud_actual", "is_fraud_pred")
            .groupBy("model_version")
            .applyInPandasWithState(_monitor, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))


def start_monitor(facts: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    writer = (monitor_stream(facts).writeStream.outputMode("append").format("parquet")
              .option("path", f"{target}/monitor").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
