"""ADWIN change detection on 0/1 prediction errors.

ADWIN (Bifet and Gavaldà, "Learning from Time-Changing Data with Adaptive
Windowing", SDM 2007) keeps a window of recent values compressed into an
exponential histogram of buckets and drops its oldest part whenever two
sub-windows have means that differ by more than a Hoeffding-style bound.

The detector is serial by nature, but it looks for a change only once every
``CLOCK`` rows.  So Spark packs the errors of that many rows into the bits of one
number, which loses nothing, and sorts these per error stream (one per model
version and optional segment), on disk if need be.  The detector then reads them
batch by batch: its task never holds more than one batch and a few buckets,
however long the stream is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import ship_package

DETECTION_SCHEMA = ("model_version string, ordinal long, tx_id long, step_number int, "
                    "estimate double, width long")


# Rows between two looks for a change.
CLOCK = 32


class Adwin:
    """ADWIN2 over a stream of numbers in [0, 1]."""

    def __init__(self, delta: float = 0.002, max_buckets: int = 5, min_side: int = 5, clock: int = CLOCK,
                 unit: int = 1):
        """``unit`` rows per base bucket: 1 feeds single values, a power of two feeds block sums."""
        self.unit = unit
        self.delta = delta
        self.max_buckets = max_buckets
        self.min_side = min_side
        self.clock = clock
        self.levels: list[list[tuple[float, float]]] = []  # per level, oldest bucket first: (sum, variance)
        self.width = 0
        self.total = 0.0
        self.variance = 0.0
        self.updates = 0

    def to_state(self) -> dict:
        """The detector as plain values, to be kept in streaming state."""
        return {"unit": self.unit, "delta": self.delta, "max_buckets": self.max_buckets, "min_side": self.min_side,
                "clock": self.clock, "levels": self.levels, "width": self.width, "total": self.total,
                "variance": self.variance, "updates": self.updates}

    @classmethod
    def from_state(cls, state: dict) -> "Adwin":
        detector = cls(state["delta"], state["max_buckets"], state["min_side"], state["clock"], state["unit"])
        detector.levels = [[tuple(b) for b in level] for level in state["levels"]]
        detector.width, detector.total = state["width"], state["total"]
        detector.variance, detector.updates = state["variance"], state["updates"]
        return detector

    @property
    def estimate(self) -> float:
        return self.total / self.width if self.width else 0.0

    def update(self, value: float) -> bool:
        """Add one value (or, with ``unit`` > 1, the sum of one block of 0/1 values).

        Returns True when the window shrank because of a change.
        """
        self.updates += 1
        size = self.unit
        inner = value - value * value / size if size > 1 else 0.0
        if self.width:
            mean = self.total / self.width
            self.variance += inner + self.width * size * (value / size - mean) ** 2 / (self.width + size)
        else:
            self.variance = inner
        self.width += size
        self.total += value
        if not self.levels:
            self.levels.append([])
        self.levels[0].append((value, inner))
        self._compress()
        return self.updates % max(1, self.clock // size) == 0 and self._detect()

    def _compress(self) -> None:
        level = 0
        while level < len(self.levels) and len(self.levels[level]) > self.max_buckets:
            (s1, v1), (s2, v2) = self.levels[level][0], self.levels[level][1]
            size = self.unit * 2 ** level
            merged = (s1 + s2, v1 + v2 + size * size * (s1 / size - s2 / size) ** 2 / (2 * size))
            del self.levels[level][:2]
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(merged)
            level += 1

    def _drop_oldest(self) -> None:
        level = len(self.levels) - 1
        while not self.levels[level]:
            level -= 1
        s, v = self.levels[level].pop(0)
        size = self.unit * 2 ** level
        rest = self.width - size
        if rest > 0:
            self.variance -= v + size * rest * (s / size - (self.total - s) / rest) ** 2 / (size + rest)
        else:
            self.variance = 0.0
        self.width = rest
        self.total -= s
        while self.levels and not self.levels[-1]:
            self.levels.pop()

    def _detect(self) -> bool:
        changed = False
        while self.width > 2 * self.min_side:
            cut = False
            head_n, head_sum = 0, 0.0
            # Walk cut points from the oldest bucket to the newest.
            for level in range(len(self.levels) - 1, -1, -1):
                for s, _ in self.levels[level]:
                    head_n += self.unit * 2 ** level
                    head_sum += s
                    tail_n = self.width - head_n
                    if head_n < self.min_side or tail_n < self.min_side:
                        continue
                    if abs(head_sum / head_n - (self.total - head_sum) / tail_n) > self._bound(head_n, tail_n):
                        cut = True
                        break
                if cut:
                    break
            if not cut:
                break
            self._drop_oldest()
            changed = True
        return changed

    def _bound(self, n0: int, n1: int) -> float:
        m = 1.0 / (1.0 / n0 + 1.0 / n1)
        delta_prime = self.delta / math.log(self.width)
        log_term = math.log(2.0 / delta_prime)
        var = self.variance / self.width
        return math.sqrt(2.0 / m * var * log_term) + 2.0 / (3.0 * m) * log_term


def scan_blocks(batches: Iterator[pd.DataFrame], delta: float, burn_in: int, unit: int) -> Iterator[pd.DataFrame]:
    """Detections in sorted blocks, given out after each batch.

    A block has its ``_stream``, the ``ordinal``, ``tx_id`` and ``step_number`` of
    its last row, and ``errors``: the sum of ``unit`` errors, or with a ``unit`` of 1
    the bits of ``CLOCK`` errors, the first one lowest.
    """
    stream, detector = None, Adwin(delta, unit=unit)
    for batch in batches:
        out = []
        for name, version, ordinal, tx_id, step, errors in zip(
                batch["_stream"], batch["model_version"], batch["ordinal"], batch["tx_id"], batch["step_number"], batch["errors"]):
            if name != stream:
                stream, detector = name, Adwin(delta, unit=unit)
            values = [errors] if unit > 1 else [errors >> place & 1 for place in range(CLOCK)]
            # Only the last value of a block can complete a clock period.
            changed = [detector.update(float(value)) for value in values][-1]
            if changed and detector.updates * unit > burn_in:
                out.append((version, ordinal, tx_id, step, detector.estimate, detector.width))
        frame = pd.DataFrame(out, columns=["model_version", "ordinal", "tx_id", "step_number", "estimate", "width"])
        yield frame.astype({"ordinal": "int64", "tx_id": "int64", "step_number": "int32", "width": "int64"})


def detect_changes(errors: DataFrame, delta: float = 0.002, burn_in: int = 100, by: list[str] | None = None,
                   block_rows: int | None = None) -> DataFrame:
    """Detections per group of an error stream.

    ``errors`` holds ``model_version``, ``ordinal`` (1, 2, 3 ... in each group),
    ``tx_id``, ``step_number`` and ``error`` (0/1).  ``by`` names the columns of a
    group, ``model_version`` among them.  A detection fires only after more
    than ``burn_in`` rows.  With ``block_rows`` (a power of two) the detector
    takes one update per sum of that many rows: the serial work shrinks by that
    factor, and a detection is reported at the last row of its block.  Rows of a
    block that is not yet full wait for it to fill.
    """
    by = by or ["model_version"]
    ship_package(errors.sparkSession)
    unit = block_rows or 1
    if unit & (unit - 1):
        raise ValueError("block_rows must be a power of two")
    size = unit if unit > 1 else CLOCK
    place = F.col("ordinal") - 1
    error = F.col("error").cast("long")
    packed = error if unit > 1 else F.call_function("shiftleft", error, F.pmod(place, F.lit(CLOCK)).cast("int"))
    blocks = (errors.groupBy(*by, F.floor(place / size).alias("_block"))
              .agg(F.sum(packed).alias("errors"), F.count(F.lit(1)).alias("_rows"), F.max("ordinal").alias("ordinal"),
                   F.max_by("tx_id", "ordinal").alias("tx_id"), F.max_by("step_number", "ordinal").alias("step_number"))
              .where(F.col("_rows") == size)
              .select(F.to_json(F.struct(*by)).alias("_stream"), "model_version", "ordinal", "tx_id", "step_number", "errors"))
    ordered = blocks.repartition("_stream").sortWithinPartitions("_stream", "ordinal")
    return ordered.mapInPandas(lambda batches: scan_blocks(batches, delta, burn_in, unit), DETECTION_SCHEMA)
