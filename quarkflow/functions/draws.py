"""Keyed uniform draws: reproducible random numbers that depend only on a row key.

Spark's own samplers depend on how rows are partitioned, so the same seed can
pick different rows after a repartition.  A draw computed from the key does
not: ``u = int(md5("<seed>:<purpose>:<key>")[:8], 16) / 2**32``, in [0, 1).
Each purpose (sampling, splitting, folds, ...) gets its own independent draw,
so a sample never falls inside one split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

SAMPLE = "sample"
SPLIT = "split"
FOLD = "fold"
SAMPLE_N = "sample_n"
STRATIFY = "strat"


def keyed_uniform(key: Column | str, purpose: str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) from the md5 of ``"<seed>:<purpose>:<key>"``."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key_col.cast("string"))
    first_32_bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return first_32_bits / F.lit(TWO_POW_32)
