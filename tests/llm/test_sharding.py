from collections import Counter

import pytest

from quarkflow.llm.sharding import fill_table, place_on_shards

NAMES = [f"s{i}" for i in range(20)]


def test_table_is_even_and_stable():
    table = [NAMES[i] for i in fill_table(NAMES, 10_007)]
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert table == [NAMES[::-1][i] for i in fill_table(NAMES[::-1], 10_007)]
    fewer = [NAMES[i] for i in fill_table(NAMES[:-1], 10_007)]
    moved = sum(a != b for a, b in zip(table, fewer) if a != NAMES[-1])
    assert moved / len(table) < 0.1


@pytest.mark.parametrize(("shards", "slots"), [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_rejects_tables_that_cannot_work(shards, slots):
    with pytest.raises(ValueError):
        fill_table(shards, slots)


def test_places_every_row(spark, docs, no_docs, texts):
    out = place_on_shards(docs, NAMES)
    assert out.columns == [c for c in docs.columns if c != "slot"] + ["slot", "shard"]
    assert out.count() == len(texts)
    many = place_on_shards(spark.range(100_000), NAMES, "id").groupBy("shard").count().toPandas()["count"]
    assert len(many) == 20 and many.max() < 1.1 * many.min()
    assert place_on_shards(spark.sql("select null as doc_id from range(3)"), NAMES).select("shard").distinct().count() == 1
    assert place_on_shards(no_docs, NAMES).count() == 0
