"""Learned quality rules: an ordered list of threshold conditions that reject poor texts.

Sequential covering grows one conjunction of thresholds at a time on two thirds
of the labelled rows, prunes it on the last third, keeps it if it is precise
enough there, and goes on with the rows it does not cover.  The list turns into
one Spark conditional expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
#: What the rules may test, as SQL over the statistics.
FEATURES = {
    "word_length": "{s}.word_chars / greatest({s}.n_words, 1)",
    "symbols_per_word": "{s}.n_symbols / greatest({s}.n_words, 1)",
    "repeated_line_share": "{s}.n_dup_lines / greatest({s}.n_lines, 1)",
    "repeated_word_share": "{s}.n_repeat_words / greatest({s}.n_words, 1)",
    "capital_share": "{s}.n_capitals / greatest({s}.word_chars, 1)",
}

Condition = tuple[str, str, float]


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside runs of ``size`` words that the text holds twice or more, first run included."""
    runs = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = end = 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The statistics named in STATS; words are separated by ASCII white space, a null text has none."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def _measure_all(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(STATS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(STATS))


def text_stats(text: Column) -> Column:
    """A struct of the statistics named in STATS for each whole text."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in STATS) + ">"
    # marked as nondeterministic so that a filter on the result does not run it a second time
    return F.arrow_udf(_measure_all, kind).asNondeterministic()(text)


def base_failed(stats: str) -> Column:
    """True for texts too short or too repetitive to judge: under 10 words, or over a fifth repeated."""
    return F.expr(f"{stats}.n_words < 10 or 100 * {stats}.n_repeat_words > 20 * {stats}.n_words")


def features(stats: str) -> list[Column]:
    return [F.expr(sql.format(s=stats)).cast("double").alias(name) for name, sql in FEATURES.items()]


def _holds(rows: np.ndarray, rule: Iterable[Condition]) -> np.ndarray:
    names = list(FEATURES)
    out = np.ones(len(rows), bool)
    for name, sign, threshold in rule:
        column = rows[:, names.index(name)]
        out &= column >= threshold if sign == ">=" else column <= threshold
    return out


def _best_condition(rows: np.ndarray, bad: np.ndarray, steps: int) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain for the bad rows."""
    before = np.log2(bad.mean())
    best: tuple[float, Condition | None] = (0.0, None)
    for i, name in enumerate(FEATURES):
        hits, others = np.sort(rows[bad, i]), np.sort(rows[~bad, i])
        cuts = np.unique(np.quantile(hits, np.linspace(0, 1, steps)))
        for sign, side in ((">=", "left"), ("<=", "right")):
            p, n = np.searchsorted(hits, cuts, side), np.searchsorted(others, cuts, side)
            if sign == ">=":
                p, n = len(hits) - p, len(others) - n
            gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1e-9)) - before)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                best = (float(gain[k]), (name, sign, float(cuts[k])))
    return best


def learn_rules(
    rows: np.ndarray, bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4,
    least_precision: float = 0.95, steps: int = 65, seed: int = 7,
) -> list[list[Condition]]:
    """Ordered rules that each reject rows; none if the labels hold no bad or no good row."""
    rules: list[list[Condition]] = []
    order = np.random.default_rng(seed).permutation(len(rows))
    grow, prune = order[len(rows) // 3:], order[:len(rows) // 3]
    while len(rules) < max_rules and bad[grow].any() and not bad[grow].all():
        rule: list[Condition] = []
        inside = grow
        while len(rule) < max_conditions and not bad[inside].all():
            _, condition = _best_condition(rows[inside], bad[inside], steps)
            if condition is None:
                break
            rule.append(condition)
            inside = grow[_holds(rows[grow], rule)]

        def worth(size: int) -> float:
            hit = bad[prune][_holds(rows[prune], rule[:size])]
            return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        caught = bad[prune][_holds(rows[prune], rule)]
        if not rule or not len(caught) or caught.mean() < least_precision:
            break
        rules.append(rule)
        grow, prune = (part[~_holds(rows[part], rule)] for part in (grow, prune))
    return rules


def verdict(rules: list[list[Condition]], stats: str) -> Column:
    """True for texts that no rule rejects: the rules as one ordered conditional expression."""
    out = F
    for rule in rules:
        tests = [f"({FEATURES[name].format(s=stats)}) {sign} {threshold!r}D" for name, sign, threshold in rule]
        out = out.when(F.expr(" and ".join(tests)), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def fit_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    quality_col: str = "quality", sample_rows: int = 20_000,
) -> list[list[Condition]]:
    """Learn rules from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``quality_col`` is 1 for good and 0 for poor texts; rows where it or the id
    is null are left out.  Texts that fail the fixed tests are left out too, as
    the rules never see them.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("good")).dropna()
        .orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows)
    )
    measured = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", "good", text_stats(F.col("text")).alias("s"))
        .where(~base_failed("s")).select("id", "good", *features("s"))
    ).toPandas().sort_values(["id", "good"])
    return learn_rules(measured[list(FEATURES)].to_numpy(float), (measured["good"] == 0).to_numpy())


def judge_quality(
    docs: DataFrame, rules: list[list[Condition]], text_col: str = "text",
) -> DataFrame:
    """``docs`` with a struct ``quality_stats`` and booleans ``base_failed`` and ``kept``.

    Empty and null texts have no words, so they fail the fixed tests and are not
    kept.  Columns of these three names in ``docs`` are replaced.
    """
    stats = "quality_stats"
    return (
        docs.withColumn(stats, text_stats(F.col(text_col)))
        .withColumn("base_failed", base_failed(stats))
        .withColumn("kept", ~F.col("base_failed") & verdict(rules, stats))
    )
