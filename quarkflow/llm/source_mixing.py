"""Mix sources to target weights: rake token weights to several marginals, then sample.

Iterative proportional fitting scales the tokens to draw from every (source,
language, topic) cell until each marginal has its target shares.  A document's
chance of being drawn is its cell's share of tokens to draw.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarkflow.session import checkpoint_root

_LOG = logging.getLogger(__name__)
_PROFILE = "struct<n_tokens:bigint, profile:array<double>>"
BUCKETS = 64
#: Profiles in a partition, about 10 MB.
PART_ROWS = 20_000


def word_profile(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words and the unit-length vector of their hashed square-root counts."""
    words = (text or "").encode().lower().split()
    counts = np.sqrt(np.bincount([crc32(w) % BUCKETS for w in words], minlength=BUCKETS))
    return len(words), counts / max(np.linalg.norm(counts), 1e-9)


def _profiles(texts: pa.Array) -> pa.Array:
    """Number of words and profile of each text."""
    found = [word_profile(t.as_py()) for t in texts]
    return pa.StructArray.from_arrays(
        [pa.array([n for n, _ in found], pa.int64()), pa.array([p.tolist() for _, p in found], pa.list_(pa.float64()))], ["n_tokens", "profile"])


def learn_topics(profiles: DataFrame, topics: int = 8) -> DataFrame:
    """``profiles`` with a ``topic`` by k-means over all rows that have words; null for the others.

    Fewer rows than ``topics`` make a topic each.  Column ``profile`` is dropped.
    """
    rows = profiles.where("n_tokens > 0").count()
    if min(rows, topics) < 2:
        return profiles.drop("profile").withColumn("topic", F.when(F.col("n_tokens") > 0, 0))
    packed = profiles.withColumn("features", array_to_vector("profile")).drop("profile")
    model = KMeans(k=min(rows, topics), seed=7, maxIter=10, predictionCol="nearest").fit(packed.where("n_tokens > 0"))
    return model.transform(packed).withColumn("topic", F.when(F.col("n_tokens") > 0, F.col("nearest"))).drop("features", "nearest")


def filling_scale(rows: DataFrame, room: str, want: str, total: float) -> float:
    """The scale at which the sum of ``min(room, scale * want)`` is ``total``, or where all rooms are full."""
    scale = 0.0
    while True:
        full = F.col(want) * scale >= F.col(room)
        held, rest = rows.agg(F.sum(F.when(full, F.col(room)).otherwise(0.0)), F.sum(F.when(~full, F.col(want)))).first()
        if not rest or (total - held) / rest <= scale * (1 + 1e-12):
            return scale
        scale = (total - held) / rest


def _wanted(cells: DataFrame, name: str, target: float | Mapping[str, float], total: float, drawn: float) -> DataFrame:
    """Tokens to draw for each value of a marginal: in proportion to its target, but no more than it has room for."""
    seen = cells.groupBy(F.col(name).alias("value")).agg(F.sum("tokens").cast("double").alias("seen"), F.sum("room").alias("room"))
    if isinstance(target, Mapping):
        shares = F.create_map(*(F.lit(x) for pair in target.items() for x in pair))
        seen = seen.withColumn("want", F.coalesce(shares[F.col("value").cast("string")], F.col("seen") / total))
    else:
        seen = seen.withColumn("want", F.pow("seen", F.lit(float(target))))
    seen = seen.checkpoint()
    scale = filling_scale(seen, "room", "want", drawn)
    return seen.select("value", F.least("room", F.col("want") * scale).alias(f"wanted_{name}"))


def rake(
    cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], sample_share: float | None = None, tolerance: float = 0.001,
) -> DataFrame:
    """``cells`` with a ``weight``, the tokens wanted from each, so that marginals have the target shares.

    ``cells`` has one row per combination, with its ``tokens``.  A target is a
    map from values to shares (values it leaves out keep the share they have),
    or an exponent that flattens the shares found: 1 leaves them, 0 makes them
    equal.  Null is a value like any other.  With ``sample_share``, weights add up to
    that share of all tokens and no cell gives more than it has: a value that is
    wanted more often is taken whole, and the others share the rest in proportion to
    their targets.  Every round scales each marginal in turn.  Rounds
    end once all marginals are within ``tolerance``, or when they come no closer
    because targets contradict each other; a warning then says how far off they are.
    """
    checkpoint_root(cells.sparkSession)
    share = 1.0 if sample_share is None else float(sample_share)
    room = F.lit(float("inf")) if sample_share is None else F.col("tokens").cast("double")
    held = cells.where("tokens > 0").withColumn("weight", F.col("tokens") * share).withColumn("room", room).checkpoint()
    total = held.agg(F.sum("tokens")).first()[0] or 0
    out = held
    for name, target in targets.items():
        out = out.join(_wanted(held, name, target, total, total * share), F.col(name).eqNullSafe(F.col("value"))).drop("value")
    out = out.checkpoint()
    before = np.inf
    while True:
        for name in targets:
            factor = F.col(f"wanted_{name}") / F.sum("weight").over(Window.partitionBy(name))
            out = out.withColumn(f"factor_{name}", factor).withColumn(
                "weight", F.least("room", F.col("weight") * F.col(f"factor_{name}")))
        out = out.checkpoint()
        worst = out.agg(*(F.max(F.abs(F.col(f"factor_{name}") - 1)) for name in targets)).first()
        off = max((w or 0.0 for w in worst), default=0.0)
        if off <= tolerance:
            break
        if off > 0.95 * before:
            _LOG.warning("Targets cannot all be met; the furthest values are off by %s",
                         ", ".join(f"{100 * w:.1f} % ({name})" for name, w in zip(targets, worst)))
            break
        before = off
    return out.select(*cells.columns, "weight")


def mix_sources(
    docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]], id_col: str = "doc_id", text_col: str = "text",
    sample_share: float = 0.5, topics: int = 8, seed: int = 11,
) -> DataFrame:
    """One row per document: id, target columns, ``n_tokens``, ``probability`` and ``sampled``.

    ``targets`` names columns of ``docs``, or ``topic``, which is learned from
    the texts.  About ``sample_share`` of all tokens is drawn; see :func:`rake` for
    values that are wanted more often than they occur.  Texts without words carry
    no tokens to weigh and are not sampled.  The draw depends on id and seed alone,
    so rows that share an id, or have none, are drawn or left together within a cell.
    """
    checkpoint_root(docs.sparkSession)
    columns = [name for name in targets if name != "topic"]
    rows = docs.select(F.col(id_col).alias("id"), *columns, F.col(text_col).alias("text"))
    parts = 1 + rows.count() // PART_ROWS
    # the first centres depend on the order of rows, so partitions follow from the rows alone
    profiles = (
        rows.select("id", *columns, F.xxhash64("id", "text").alias("place"), F.arrow_udf(_profiles, _PROFILE).asNondeterministic()("text").alias("p"))
        .select("id", *columns, "place", "p.*").repartition(parts, "place").sortWithinPartitions("place").drop("place").checkpoint()
    )
    measured = learn_topics(profiles, topics).select("id", *columns, "topic", "n_tokens")
    cells = rake(measured.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens")), targets, sample_share)
    chance = cells.select(*(F.col(name).alias(f"cell_{name}") for name in targets), (F.col("weight") / F.col("tokens")).alias("chance"))
    same = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in targets]
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        measured.join(chance, same, "left")
        .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("chance")).otherwise(F.lit(0.0)))
        .select(F.col("id").alias(id_col), *targets, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled"))
    )
