"""Keys for documents, some of which may lack an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stand-ins begin here; ids are taken to be smaller.
FIRST_STAND_IN = 1 << 62


def key_of(id_col: str | Column, text_col: str | Column) -> Column:
    """The id as bigint or, without one, a hash of the text from ``FIRST_STAND_IN`` upwards.

    Equal texts without an id share a key, so such rows stay or go together, and
    any document with an id comes before them.
    """
    stand_in = F.shiftrightunsigned(F.xxhash64(text_col), 2).bitwiseOR(F.lit(FIRST_STAND_IN))
    return F.coalesce((F.col(id_col) if isinstance(id_col, str) else id_col).cast("bigint"), stand_in)


def id_of(key: str) -> Column:
    """The id that a key stands for; null for a stand-in."""
    return F.when(F.col(key) < FIRST_STAND_IN, F.col(key))
