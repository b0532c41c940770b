"""Checks of the risk model: later purchases, groups, drifting inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from rebound.plans import models
from rebound.schema import MODEL_INPUTS, NUMERIC_FEATURES


def _drift(reference: list, compared: list, number: bool) -> float:
    if number:
        known = sorted(v for v in reference if v is not None)
        cuts = {next(v for i, v in enumerate(known, 1) if 10 * i >= k * len(known)) for k in range(1, 10)} if known else set()
        place = lambda v: None if v is None else sum(c < v for c in cuts)
        reference, compared = [*map(place, reference)], [*map(place, compared)]
    p, q = Counter(reference), Counter(compared)
    share = lambda counts, c, rows: counts[c] / len(rows) or 0.0001
    pairs = [(share(p, c, reference), share(q, c, compared)) for c in p.keys() | q.keys()]
    return sum((b - a) * math.log(b / a) for a, b in pairs)


def test_drift_of_deliveries(spark, tiny_dir):
    found = models.input_drift(spark, tiny_dir).collect()
    assert found and len(found) % 10 == 0 and all(r["drift"] >= 0 for r in found)
