"""Place documents on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming the next free slot they prefer.  The
table is evenly filled, and adding or removing a shard moves few other slots.
A document's key is hashed to a slot, so placement is one look-up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_table(shards: Sequence[str], slots: int = 65_537) -> np.ndarray:
    """For each slot, the position in ``shards`` of its owner; ``slots`` must be prime.

    The table is the same whatever order the shards are listed in.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("name at least one shard, each once, and no more shards than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    place = {i: xxhash.xxh64_intdigest(shards[i], 1) % slots for i in turns}
    step = {i: xxhash.xxh64_intdigest(shards[i], 2) % (slots - 1) + 1 for i in turns}
    table = [-1] * slots
    free = slots
    while free:
        for i in turns[:free]:
            while table[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            table[place[i]] = i
            free -= 1
    return np.array(table)


def place_on_shards(
    docs: DataFrame, shards: Sequence[str], key_col: str = "doc_id", slots: int = 65_537,
) -> DataFrame:
    """``docs`` with columns ``slot`` and ``shard``; columns of these names are replaced.

    The broadcast table has ``slots`` rows whatever the size of the data.  Equal
    keys meet on one shard; null keys do too.
    """
    table = fill_table(shards, slots)
    owners = docs.sparkSession.createDataFrame(
        pd.DataFrame({"slot": np.arange(slots), "shard": np.array(shards, object)[table]}))
    slot = F.pmod(F.xxhash64(key_col), F.lit(slots)).cast("bigint")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(owners), "slot").select(
        *(c for c in docs.columns if c not in ("slot", "shard")), "slot", "shard")
