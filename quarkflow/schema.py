"""Column names and declared schemas of the labelled event data and its reports."""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "label"

# The 18 kinematic features of a collision event, in stored column order.
FEATURES = [
    "lepton_1_pT", "lepton_1_eta", "lepton_1_phi",
    "lepton_2_pT", "lepton_2_eta", "lepton_2_phi",
    "missing_energy_magnitude", "missing_energy_phi",
    "MET_rel", "axial_MET", "M_R", "M_TR_2", "R", "MT2",
    "S_R", "M_Delta_R", "dPhi_r_b", "cos_theta_r1",
]

# Bookkeeping columns of the event table that are never model inputs.
EVENT_META = [
    "event_id", "run_number", "event_number", "reco_version",
    "recorded_at", "ingested_at", "source_file",
]

EVENT_KEY = "event_id"
EVENT_VERSION = "reco_version"

# Raw CSV layout: label first, then the features, all nullable doubles.
RAW_COLUMNS = [LABEL] + FEATURES


def all_double_schema(columns: list[str]) -> T.StructType:
    """A flat schema of nullable doubles, bound to CSV fields by position."""
    return T.StructType([T.StructField(c, T.DoubleType(), True) for c in columns])


COUNT_CELL = T.StructType([
    T.StructField("y", T.IntegerType(), True),
    T.StructField("yhat", T.IntegerType(), True),
    T.StructField("count", T.LongType(), True),
])
COUNT_CELLS = T.ArrayType(COUNT_CELL, True)

# One metrics record per (run, model), as stored in JSON files.
RUN_RECORD = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("sample_fraction", T.DoubleType(), True),
    T.StructField("auc_roc", T.DoubleType(), True),
    T.StructField("auc_pr", T.DoubleType(), True),
    T.StructField("f1", T.DoubleType(), True),
    T.StructField("confusion_matrix_counts", COUNT_CELLS, True),
])

# Summary report columns, alphabetical, counts as compact JSON text.
SUMMARY_COLUMNS = [
    "auc_pr", "auc_roc", "confusion_matrix_counts", "f1", "model", "run_id",
    "sample_fraction",
]
