import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from maplens.llm import bpe
from maplens.llm.common import tokenizer_file

ODD = [
    "", " ", "\n\n  x", "a<|endoftext|>b <|endoftext|>", "it's  we'll\tDON'T   12 ３４", "漢字" * 900, "é" * 3000,
    "x" * 3000, "the " * 5000, "   \n" * 900, "😀 a b" * 700, "line one\r\nline two  \n" * 200, "á \x1c\x1f\x85 b",
]


@pytest.fixture(scope="module")
def own():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _texts():
    rng = random.Random(3)
    parts = ["the", "quick", "ÉTÉ's", "<|endoftext|>", "\n", "  ", "über", "12", "...", "漢字", "brown fox", "\t"]
    passages = [" ".join(rng.choice(parts) for _ in range(400)) for _ in range(5)]
    mixed = ["".join(rng.choice(passages)[rng.randrange(300) :] for _ in range(4)) for _ in range(40)]
    return ODD + mixed + ["".join(rng.choice(parts) for _ in range(900)) for _ in range(20)]


def test_ids_equal_the_tokenizer_library(own, monkeypatch):
    for mask, least in ((0x3FF, 256), (0x1F, 20), (0x3, 1)):
        monkeypatch.setattr(bpe, "CUT_MASK", mask)
        monkeypatch.setattr(bpe, "LEAST_CHUNK", least)
        encoder = bpe.ChunkEncoder(tokenizer_file("byte_bpe_50k.json").decode())
        for text in _texts():
            assert encoder.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids, text[:60]
        assert encoder.reused > 20


def test_very_long_white_space(own):
    encoder = bpe.ChunkEncoder(tokenizer_file("byte_bpe_50k.json").decode())
    for text in ("a b" + " " * 2_000_000 + "c", "\n" * 1_100_000, "x " + "\t" * 15_000 + " y"):
        assert encoder.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_documents(spark, data_dir, own):
    base = os.path.join(data_dir, "sf0.001")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = bpe.document_tokens(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = own.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(own.decode(ids, skip_special_tokens=False))


def test_null_repeated_and_clashing_columns(spark):
    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    docs = spark.createDataFrame([(1, None, "k"), (1, "a b", "k"), (1, "a b", "k")], "doc_id long, text string, ids string")
    back = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary)
    assert sorted((r.text, len(r.ids)) for r in back.collect()) == [("", 0), ("a b", 2), ("a b", 2)]
    assert bpe.encode_texts(docs.limit(0), vocabulary).collect() == []
