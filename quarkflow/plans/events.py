"""Jobs over the labelled event table (``collision_events``).

The table holds one row per delivered event record: exact repeats, second
reconstructions (``reco_version`` 2) and rows with null or NaN values occur.
*Clean rows* are the latest version of each event, kept when its label is 0
or 1 and all 18 features are real numbers.  Samples, splits and folds use
keyed draws of ``event_id`` so every engine and partitioning agrees.

Each ``*_SQL`` constant states the same result in DuckDB SQL; tests compare.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarkflow.functions.draws import FOLD, SAMPLE, SPLIT, keyed_uniform
from quarkflow.operators import cleaning, layout, sampling
from quarkflow.operators.features import assemble_features as assembler
from quarkflow.operators.features import scale_features as scaler
from quarkflow.operators.features import scale_stats
from quarkflow.schema import EVENT_KEY, EVENT_META, FEATURES, LABEL
from quarkflow.session import persist_result, scratch_dir
from quarkflow.tables import read_table

SAMPLE_FRACTION = 0.3
TRAIN_FRACTION = 0.8


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered event record, repeats included."""
    return read_table(spark, tables_dir, "collision_events")


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each event, when valid for training."""
    return cleaning.clean_events(events(spark, tables_dir))


def sampled(spark: SparkSession, tables_dir: str,
            fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Clean rows whose keyed sample draw is below ``fraction``.

    The draw depends only on ``event_id``, so the filter is pushed below the
    de-duplication and fewer rows are shuffled.
    """
    rows = events(spark, tables_dir).where(keyed_uniform(EVENT_KEY, SAMPLE) < F.lit(fraction))
    return cleaning.clean_events(rows)


def cast_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label as int (for counting) and as double (for training), per delivered row."""
    rows = events(spark, tables_dir)
    return rows.select(EVENT_KEY, "reco_version",
                       F.col(LABEL).cast("int").alias("label_int"),
                       F.col(LABEL).cast("double").alias("label_double"))


def feature_columns(df: DataFrame, label: str = LABEL,
                    exclude: list[str] | tuple[str, ...] = ()) -> list[str]:
    """Every column except the label and ``exclude``, in table order."""
    dropped = {label, *exclude}
    return [c for c in df.columns if c not in dropped]


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature columns of every delivered row, in table order."""
    rows = events(spark, tables_dir)
    return rows.select(*feature_columns(rows, LABEL, EVENT_META))


def keyed_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct event: its sample, split and fold draws."""
    ids = events(spark, tables_dir).select(EVENT_KEY).distinct()
    return ids.select(EVENT_KEY,
                      keyed_uniform(EVENT_KEY, SAMPLE).alias("u_sample"),
                      keyed_uniform(EVENT_KEY, SPLIT).alias("u_split"),
                      keyed_uniform(EVENT_KEY, FOLD).alias("u_fold"))


def assemble_features(spark: SparkSession, tables_dir: str,
                      handle_invalid: str = "skip") -> DataFrame:
    """Feature vector of each row; rows with a null or NaN feature skipped (or failing)."""
    rows = events(spark, tables_dir)
    packed = assembler(FEATURES, "features_vec", handle_invalid).transform(rows)
    return packed.select(EVENT_KEY, "reco_version", LABEL,
                         vector_to_array("features_vec").alias("features"))


def _split_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir).withColumn(
        "split", F.when(keyed_uniform(EVENT_KEY, SPLIT) < TRAIN_FRACTION, F.lit("train"))
        .otherwise(F.lit("test")))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows scaled by the training rows' standard deviations (no centring)."""
    rows = _split_clean(spark, tables_dir)
    packed = assembler(FEATURES, "features_vec").transform(rows)
    model = scaler("features_vec", "scaled").fit(packed.where(F.col("split") == "train"))
    return model.transform(packed).select(EVENT_KEY, "split",
                                          vector_to_array("scaled").alias("scaled"))


def feature_scale_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev and scaling factor of each feature over training rows."""
    train = _split_clean(spark, tables_dir).where(F.col("split") == "train")
    return scale_stats(train, FEATURES)


def feature_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaNs, valid values and their range per column of the labelled table."""
    return cleaning.null_audit(events(spark, tables_dir), [LABEL] + FEATURES)


def quarantine(spark: SparkSession, tables_dir: str, clean_path: str,
               quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``clean_path`` and invalid ones, with reasons, to ``quarantine_path``.

    Returns both tables as read back from storage.
    """
    valid, invalid = cleaning.split_valid(events(spark, tables_dir))
    valid.write.mode("overwrite").parquet(clean_path)
    invalid.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Invalid rows with their first reason and count of bad features."""
    out = out_dir or scratch_dir(spark, "quarantine")
    _, invalid = quarantine(spark, tables_dir, f"{out}/clean", f"{out}/quarantine")
    return invalid.select(EVENT_KEY, "reco_version", "reason",
                          F.col("bad_features").cast("int"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value, null being one value."""
    return events(spark, tables_dir).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))


def sample_fraction(spark: SparkSession, tables_dir: str,
                    fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Keyed sample of clean rows, identical under any partitioning."""
    return sampled(spark, tables_dir, fraction).select(
        EVENT_KEY, LABEL, keyed_uniform(EVENT_KEY, SAMPLE).alias("u_sample"))


def sample_fraction_native(spark: SparkSession, tables_dir: str,
                           fraction: float = SAMPLE_FRACTION, seed: int = 42) -> DataFrame:
    """Spark's seeded Bernoulli sample of clean rows."""
    rows = clean(spark, tables_dir).select(EVENT_KEY, LABEL)
    return sampling.sample_fraction_native(rows, fraction, seed)


def sample_exact_n(spark: SparkSession, tables_dir: str, n: int = 300000) -> DataFrame:
    """The n clean rows with the smallest keyed draw, ranked."""
    rows = clean(spark, tables_dir).select(EVENT_KEY, LABEL)
    return sampling.sample_exact_n(rows, n, EVENT_KEY).select(EVENT_KEY, LABEL, "rank")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 80/20 train/test split of the 30 % sample."""
    rows = sampled(spark, tables_dir).select(EVENT_KEY, LABEL)
    return sampling.random_split(rows, (TRAIN_FRACTION, 1 - TRAIN_FRACTION), EVENT_KEY)


def random_split_native(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Spark's seeded 80/20 split of clean rows, tagged by split."""
    rows = clean(spark, tables_dir).select(EVENT_KEY, LABEL)
    train, test = sampling.random_split_native(rows, (0.8, 0.2), seed)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))


def stratified_split(spark: SparkSession, tables_dir: str, n: int = 300000,
                     test_size: float = 0.2) -> DataFrame:
    """Exact-size, class-preserving split of the exact-n sample."""
    rows = sample_exact_n(spark, tables_dir, n).select(EVENT_KEY, LABEL)
    return sampling.stratified_split(rows, LABEL, EVENT_KEY, test_size).select(
        EVENT_KEY, LABEL, "split")


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Fold of each training row of the keyed split."""
    train = random_split(spark, tables_dir).where(F.col("split") == "train")
    return sampling.kfold_assign(train, k, EVENT_KEY).select(EVENT_KEY, LABEL, "fold")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positives per split; both splits listed even when empty."""
    rows = random_split(spark, tables_dir)
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col(LABEL) == 1).alias("positives"))
    names = spark.createDataFrame([("train",), ("test",)], "split string")
    return names.join(counts, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"))


def _all_partitions(spark: SparkSession, sizes: DataFrame, num_partitions: int,
                    splits: list[str] | None = None) -> DataFrame:
    """Zero-filled sizes for every partition id (and every split, when given)."""
    ids = spark.range(num_partitions).select(F.col("id").cast("int").alias("partition_id"))
    keys = ["partition_id"]
    if splits:
        ids = ids.select(F.explode(F.array(*[F.lit(s) for s in splits])).alias("split"),
                         "partition_id")
        keys = ["split", "partition_id"]
    return ids.join(sizes, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def repartition_by_key(spark: SparkSession, tables_dir: str, key: str = "run_number",
                       num_partitions: int = 64) -> DataFrame:
    """Rows per partition after distributing every row by run, hot runs split."""
    spread = layout.repartition_by_key(events(spark, tables_dir), key, num_partitions)
    sizes = layout.partition_sizes(spread)
    return _all_partitions(spark, sizes, num_partitions)


def balance_and_cache(spark: SparkSession, tables_dir: str,
                      num_partitions: int = 64) -> DataFrame:
    """Rows per partition of the cached, rebalanced train and test splits.

    Both splits are cached and filled before use and released when the job
    ends; the small result is checkpointed first so it outlives the caches.
    """
    rows = random_split(spark, tables_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    with layout.balanced_cache(train, test, num_partitions=num_partitions) as (tr, te):
        sizes = (layout.partition_sizes(tr).withColumn("split", F.lit("train"))
                 .unionByName(layout.partition_sizes(te).withColumn("split", F.lit("test"))))
        return persist_result(_all_partitions(spark, sizes, num_partitions, ["train", "test"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``collision_events``.

_VALID_FEATURES = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)


def _draw_sql(purpose: str) -> str:
    return (f"('0x' || substr(md5('42:{purpose}:' || event_id::VARCHAR), 1, 8))::BIGINT"
            " / 4294967296.0")


CLEAN_CTE = f"""
latest AS (SELECT * FROM collision_events
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reco_version DESC) = 1),
clean AS (SELECT * FROM latest WHERE label IN (0, 1) AND {_VALID_FEATURES})"""

SAMPLED_CTE = CLEAN_CTE + f""",
sampled AS (SELECT *, {_draw_sql('sample')} AS u_sample, {_draw_sql('split')} AS u_split
            FROM clean WHERE {_draw_sql('sample')} < 0.3)"""

CAST_LABEL_SQL = """
SELECT event_id, reco_version, trunc(label)::INTEGER AS label_int, label::DOUBLE AS label_double
FROM collision_events"""

SELECT_FEATURES_SQL = "SELECT " + ", ".join(FEATURES) + " FROM collision_events"

KEYED_DRAW_SQL = f"""
SELECT event_id, {_draw_sql('sample')} AS u_sample, {_draw_sql('split')} AS u_split,
       {_draw_sql('fold')} AS u_fold
FROM (SELECT DISTINCT event_id FROM collision_events)"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT event_id, reco_version, label, [{', '.join(FEATURES)}]::DOUBLE[] AS features
FROM collision_events WHERE {_VALID_FEATURES}"""

_SCALE_CTE = CLEAN_CTE + f""",
split AS (SELECT *, CASE WHEN {_draw_sql('split')} < 0.8 THEN 'train' ELSE 'test' END AS split
          FROM clean),
sd AS (SELECT {', '.join(f'stddev_samp({c}) AS {c}' for c in FEATURES)}
       FROM split WHERE split = 'train')"""

SCALE_FEATURES_SQL = "WITH" + _SCALE_CTE + """
SELECT s.event_id, s.split, [""" + ", ".join(
    f"CASE WHEN sd.{c} = 0 THEN 0.0 ELSE s.{c} / sd.{c} END" for c in FEATURES) + """]::DOUBLE[]
  AS scaled
FROM split s JOIN sd ON true"""

FEATURE_SCALE_STATS_SQL = "WITH" + CLEAN_CTE + f""",
train AS (SELECT * FROM clean WHERE {_draw_sql('split')} < 0.8)
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, {i + 1}::INTEGER AS position, count(*)::BIGINT AS n,
       avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CASE WHEN stddev_samp({c}) = 0 THEN 0.0 ELSE 1.0 / stddev_samp({c}) END AS factor
FROM train""" for i, c in enumerate(FEATURES))

FEATURE_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE isnan({c}))::BIGINT AS n_nan,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}))::BIGINT AS n_valid,
       min({c}) FILTER (WHERE NOT isnan({c})) AS min_value,
       max({c}) FILTER (WHERE NOT isnan({c})) AS max_value
FROM collision_events""" for c in [LABEL] + FEATURES)

QUARANTINE_INVALID_ROWS_SQL = """
SELECT event_id, reco_version, reason, bad_features FROM (
  SELECT event_id, reco_version,
    CASE WHEN label IS NULL THEN 'null_label'
         WHEN label NOT IN (0, 1) OR isnan(label) THEN 'bad_label'
         WHEN """ + " OR ".join(f"{c} IS NULL" for c in FEATURES) + """ THEN 'null_feature'
         WHEN """ + " OR ".join(f"isnan({c})" for c in FEATURES) + """ THEN 'nan_feature'
    END AS reason,
    (""" + " + ".join(f"({c} IS NULL OR isnan({c}))::INTEGER" for c in FEATURES) + """
    )::INTEGER AS bad_features
  FROM collision_events)
WHERE reason IS NOT NULL"""

LABEL_DISTRIBUTION_SQL = """
SELECT label, count(*)::BIGINT AS n FROM collision_events GROUP BY label"""

SAMPLE_FRACTION_SQL = "WITH" + SAMPLED_CTE + """
SELECT event_id, label, u_sample FROM sampled"""

SAMPLE_EXACT_N_SQL = "WITH" + CLEAN_CTE + f""",
ranked AS (SELECT event_id, label,
                  row_number() OVER (ORDER BY {_draw_sql('sample_n')}, event_id)::BIGINT AS rank
           FROM clean)
SELECT event_id, label, rank FROM ranked WHERE rank <= 300000"""

RANDOM_SPLIT_SQL = "WITH" + SAMPLED_CTE + """
SELECT event_id, label, CASE WHEN u_split < 0.8 THEN 'train' ELSE 'test' END AS split
FROM sampled"""

STRATIFIED_SPLIT_SQL = "WITH" + CLEAN_CTE + f""",
ranked AS (SELECT event_id, label,
                  row_number() OVER (ORDER BY {_draw_sql('sample_n')}, event_id) AS rank
           FROM clean),
pool AS (SELECT event_id, label FROM ranked WHERE rank <= 300000),
cnt AS (SELECT label, count(*)::BIGINT AS n_c FROM pool GROUP BY label),
tot AS (SELECT sum(n_c)::BIGINT AS n, ceil(sum(n_c) * 0.2)::BIGINT AS t FROM cnt),
share AS (SELECT c.label, (tot.t * c.n_c) // tot.n AS fl, (tot.t * c.n_c) % tot.n AS rem,
                 tot.t - sum((tot.t * c.n_c) // tot.n) OVER () AS leftover
          FROM cnt c JOIN tot ON true),
quota AS (SELECT label, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= leftover
                                 THEN 1 ELSE 0 END AS q FROM share),
inclass AS (SELECT p.event_id, p.label,
                   row_number() OVER (PARTITION BY p.label
                                      ORDER BY {_draw_sql('strat')}, p.event_id) AS r
            FROM pool p)
SELECT i.event_id, i.label, CASE WHEN i.r <= q.q THEN 'test' ELSE 'train' END AS split
FROM inclass i JOIN quota q USING (label)"""

KFOLD_ASSIGN_SQL = "WITH" + SAMPLED_CTE + f"""
SELECT event_id, label, floor(3 * {_draw_sql('fold')})::INTEGER AS fold
FROM sampled WHERE u_split < 0.8"""

SPLIT_COUNTS_SQL = "WITH" + SAMPLED_CTE + """,
tagged AS (SELECT CASE WHEN u_split < 0.8 THEN 'train' ELSE 'test' END AS split, label
           FROM sampled)
SELECT s.split, count(t.split)::BIGINT AS n,
       count(*) FILTER (WHERE t.label = 1)::BIGINT AS positives
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN tagged t USING (split)
GROUP BY s.split"""


def feature_drift_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquisition run and feature: how far the run's mean sits from the whole table's.

    Over clean rows.  ``z`` is the run mean's distance from the overall mean
    in standard errors (overall sample stddev / sqrt(run rows)); runs whose
    features moved stand out with large ``|z|``.  Features are unpivoted so
    every (run, feature) is one partial-aggregated group; a run holding a
    large share of rows is combined map-side like any other.
    """
    rows = clean(spark, tables_dir)
    long = rows.select("run_number", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])))
    run, feature = F.col("run_number"), F.col("feature")
    # one pass gives runs and the whole table; a row per run and feature is stored
    stats = persist_result(
        long.groupingSets([[run, feature], [feature]], run, feature).agg(
            F.grouping("run_number").alias("whole"), F.count(F.lit(1)).alias("n"),
            F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")))
    per_run = stats.where("whole = 0").select("run_number", "feature", "n", F.col("mean").alias("run_mean"))
    overall = stats.where("whole = 1").select(
        "feature", F.col("mean").alias("overall_mean"), F.col("stddev").alias("overall_stddev"))
    z = (F.col("run_mean") - F.col("overall_mean")) / \
        (F.col("overall_stddev") / F.sqrt(F.col("n")))
    return (per_run.join(F.broadcast(overall), "feature")
            .select("run_number", "feature", "n", "run_mean", "overall_mean",
                    "overall_stddev",
                    F.when(F.col("overall_stddev") > 0, z).alias("z")))


FEATURE_DRIFT_BY_RUN_SQL = "WITH" + CLEAN_CTE + """,
long AS (SELECT run_number, feature, value FROM clean
         UNPIVOT (value FOR feature IN (""" + ", ".join(FEATURES) + """))),
per_run AS (SELECT run_number, feature, count(*)::BIGINT AS n, avg(value) AS run_mean
            FROM long GROUP BY run_number, feature),
overall AS (SELECT feature, avg(value) AS overall_mean, stddev_samp(value) AS overall_stddev
            FROM long GROUP BY feature)
SELECT p.run_number, p.feature, p.n, p.run_mean, o.overall_mean, o.overall_stddev,
       CASE WHEN o.overall_stddev > 0
            THEN (p.run_mean - o.overall_mean) / (o.overall_stddev / sqrt(p.n)) END AS z
FROM per_run p JOIN overall o USING (feature)"""


def run_quality_report(spark: SparkSession, tables_dir: str,
                       late_after: str = "1 day") -> DataFrame:
    """Per acquisition run: how dirty its delivered records are, to flag runs before training.

    Over every delivered row: rows, distinct events, the share of rows that
    repeat an (event, version) already delivered, the share of events that
    were re-processed (a version above 1), the share of rows unusable for
    training (bad label or a null/NaN feature), and the share of rows
    ingested more than ``late_after`` after they were recorded.  One grouped
    aggregation; a run holding many rows is combined map-side.
    """
    rows = events(spark, tables_dir)
    late = F.col("ingested_at") > F.col("recorded_at") + F.expr(f"INTERVAL {late_after}")
    per_run = rows.groupBy("run_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(EVENT_KEY).alias("n_events"),
        F.countDistinct(EVENT_KEY, "reco_version").alias("_versions"),
        F.countDistinct(F.when(F.col("reco_version") > 1, F.col(EVENT_KEY))).alias("_redone"),
        F.count_if(~cleaning.is_valid()).alias("_invalid"),
        F.count_if(late).alias("_late"))
    n = F.col("n_rows").cast("double")
    return per_run.select(
        "run_number", "n_rows", "n_events",
        ((F.col("n_rows") - F.col("_versions")) / n).alias("repeat_share"),
        (F.col("_redone") / F.col("n_events").cast("double")).alias("reprocessed_share"),
        (F.col("_invalid") / n).alias("invalid_share"),
        (F.col("_late") / n).alias("late_share"))


RUN_QUALITY_REPORT_SQL = f"""
SELECT run_number, count(*)::BIGINT AS n_rows, count(DISTINCT event_id)::BIGINT AS n_events,
       (count(*) - count(DISTINCT (event_id, reco_version)))::DOUBLE / count(*) AS repeat_share,
       count(DISTINCT CASE WHEN reco_version > 1 THEN event_id END)::DOUBLE
         / count(DISTINCT event_id) AS reprocessed_share,
       count(*) FILTER (WHERE NOT (coalesce(label IN (0, 1), false) AND {_VALID_FEATURES}))::DOUBLE
         / count(*) AS invalid_share,
       count(*) FILTER (WHERE ingested_at > recorded_at + INTERVAL 1 DAY)::DOUBLE
         / count(*) AS late_share
FROM collision_events GROUP BY run_number"""
