import base64
import os
from hashlib import sha256
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarkflow.llm import byte_bpe, queries, token_files
from quarkflow.llm.queries import tokenizer_path

RANKS, TOKENIZER = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoding():
    pairs = [line.split() for line in open(RANKS, "rb")]
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def test_encodes_like_tiktoken_and_decodes_back(docs, texts, no_docs, encoding):
    out = docs.select("doc_id", byte_bpe.encode(F.col("text"), RANKS).alias("ids")).withColumn("back", byte_bpe.decode(F.col("ids"), RANKS))
    rows = out.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
    assert no_docs.select(byte_bpe.encode(F.col("text"), RANKS)).count() == 0


def test_every_token_and_byte(encoding):
    codec = byte_bpe.ByteBpe(RANKS)
    texts = [t.decode() for t in byte_bpe.read_ranks(RANKS) if t.decode("utf-8", "ignore").encode() == t]
    texts += ["".join(map(chr, range(n, n + 256))) for n in range(0, 0x3000, 256)] + [" a  b　 c \x1c d\x85 e", "\n \n  x"]
    texts += ["One.\nTwo, three!? Four\n5", ".\n", "a\n\nb c.", "x .y 's it's O'Neil", "Größe:\nÉté;à"]
    for text, ids in zip(texts, codec.encode(pa.array(texts))):
        assert ids.tolist() == encoding.encode_ordinary(text), repr(text)


def test_rejects_ranks_with_gaps(scratch):
    path = os.path.join(scratch, "ranks")
    with open(path, "w") as out:
        out.write("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(path)


def test_files_give_back_every_document(spark, docs, texts, no_docs, scratch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    files = token_files.write_token_files(docs, scratch, TOKENIZER, end_id=2)
    asked = docs.select("doc_id").union(spark.sql("select 999999L union all select -999999L union all select null"))
    rows = {r.doc_id: r for r in token_files.read_token_files(files, asked).collect()}
    assert len(rows) == len(texts) + 2 and rows[999999].ids is None and rows[-999999].start is None
    start = 0
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert rows[key].start == start
        assert np.frombuffer(bytes(rows[key].ids), "<u4").tolist() == ids
        start += len(ids)
    empty = token_files.write_token_files(no_docs, scratch, TOKENIZER, end_id=2)
    assert empty.count() == 0
    assert all(r.ids is None for r in token_files.read_token_files(empty, docs).collect())


def test_repeated_and_missing_ids(spark, scratch):
    rows = [(5, "b"), (None, "lost"), (5, "a"), (7, "c"), (None, None)]
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), scratch, TOKENIZER, end_id=2)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {t: [*tokenizer.encode(t).ids, 2] for t in ("a", "b", "c", "lost")}
    out = {r.doc_id: r for r in token_files.read_token_files(files, spark.sql("select explode(array(5L, 7L)) doc_id")).collect()}
    assert np.frombuffer(bytes(out[5].ids), "<u4").tolist() == ids["a"] + ids["b"]
    assert out[5].start == 1 + len(ids["lost"]) and out[7].start == out[5].start + 4


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(10**12, 50_000, replace=False) - 10**11
    hashed = token_files.PerfectHash.build(keys)
    assert sorted(hashed.numbers(keys)) == list(range(50_000))
    assert zlib.crc32(b"") == 0 and len(token_files.PerfectHash.build(keys[:0]).levels) == 0


def test_registered_digests(spark, docs, texts, encoding, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.token_round_trip(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest())
