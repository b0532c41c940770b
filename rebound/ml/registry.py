"""Which saved return-risk model is current.

Models are saved to fresh folders and never overwritten in place by training.  The
registry is an append-only table of events (a model registered, or all models retired);
the latest event decides the current model.  Retiring models therefore needs no deletion.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rebound.sources.tables import read_if_present


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.events = f"{self.root}/events"

    def new_model_path(self) -> str:
        return f"{self.root}/models/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def _record(self, model_path: str | None) -> None:
        event = self.spark.createDataFrame(
            [(time.time_ns(), model_path)], "recorded_ns long, model_path string"
        )
        event.write.mode("append").parquet(self.events)

    def register(self, model_path: str) -> None:
        self._record(model_path)

    def retire_all(self) -> None:
        """After this, no model is current until a new one is registered."""
        self._record(None)

    def current(self) -> str | None:
        events = read_if_present(self.spark, self.events, "recorded_ns long, model_path string")
        if events is None:
            return None
        latest = events.orderBy(F.desc("recorded_ns")).limit(1).collect()
        return latest[0]["model_path"] if latest else None
