"""Whole-device samples of the event log.

A device is kept when a seeded 64-bit hash of its id falls below ``rate`` of
the hash range: each device is chosen independently of its events, with
probability ``rate``, repeatably for a seed, and all or none of its events are
kept.  The choice is a per-row expression, so sampling is a map-only filter with
no shuffle and no device list; a very busy device is treated like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RATE = 1.0 / 1000.0
_BUCKETS = 1 << 40


def device_in_sample(rate: float = DEFAULT_RATE, seed: int = 42, key: str = "device_id") -> Column:
    """True for the devices of the sample (NULL ids are never sampled)."""
    if not (0 < rate <= 1):
        raise ValueError("the sample rate must be in (0, 1]")
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(_BUCKETS))
    return F.col(key).isNotNull() & (bucket < F.lit(int(round(rate * _BUCKETS))))


def sample_devices(events: DataFrame, rate: float = DEFAULT_RATE, seed: int = 42) -> DataFrame:
    """Every event (duplicates kept) of the sampled devices, unchanged."""
    return events.where(device_in_sample(rate, seed))
