"""Tick arithmetic: fixed windows and scan buckets.

Ticks are whole seconds numbered from 1 on a clock all robots share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

# Width in ticks of the buckets that split one robot's (or one pair's)
# history for ordered scans.  About 12 days of ticks: a robot logging
# every tick puts at most ~1M rows into one window partition.
SCAN_BUCKET = 1 << 20


def window_start(tick: Column, width: int) -> Column:
    """First tick of the fixed window [k*w + 1, (k+1)*w] holding ``tick``."""
    w = F.lit(int(width)).cast("bigint")
    return F.floor((tick - F.lit(1)) / w).cast("bigint") * w + F.lit(1)


def bucket(tick: Column, width: int) -> Column:
    """Scan bucket of a tick: floor(tick / width)."""
    return F.floor(tick / F.lit(int(width))).cast("bigint")
