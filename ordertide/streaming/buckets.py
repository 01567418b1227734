"""Streaming state kept for many keys together.

Spark calls Python once for each state entry that a batch touches, which costs far more than
the work on a few events.  So keys share entries: their number stops growing with the topic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Part of the state's format: a stream goes on from its checkpoint only with the same number.
BUCKETS = 16_384


def state_bucket(key: str) -> Column:
    """The state entry that holds the key in column ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
