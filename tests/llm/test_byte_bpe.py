"""Encoding agrees with the reference tokenizer library and decodes to the same bytes."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from boardlens.llm import byte_bpe

TEXTS = [None, "", " ", "a", "Hello  world, it's 2024!\n\n  done ", "äöü ß été", "日本語の文章。" * 40,
         "a" * 3000, "ab" * 500, "!?" * 300, "\x00\x1c \x85 \xa0x", "é \U0001f600\U0001f600",
         "repeated", "repeated", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_vocabulary())


@pytest.fixture(scope="module")
def bpe(ranks):
    return byte_bpe.ByteBpe(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def test_columns_match_the_library(spark, library):
    tokens = byte_bpe.TokenColumns(spark, byte_bpe.default_vocabulary())
    df = spark.createDataFrame(list(enumerate(TEXTS)), "ids int, text string")
    rows = df.select("text", tokens.encode("text").alias("out"),
                     tokens.decode(tokens.encode("text")).alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for text, out, back in rows:
        assert out == library.encode_ordinary(text or "")
        assert bytes(back) == (text or "").encode()


def test_empty_table(spark):
    tokens = byte_bpe.TokenColumns(spark, byte_bpe.default_vocabulary())
    df = spark.createDataFrame([], "text string")
    assert df.select(tokens.encode("text")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=300), min_size=1, max_size=5))
def test_any_text(bpe, library, texts):
    out = bpe.encoder()(pa.array(texts))
    assert out.to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert bpe.decode(out).to_pylist() == [t.encode() for t in texts]


def test_memory_starts_afresh(bpe, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 3)
    encode = bpe.encoder()
    for text in ("one two three four five", "two three six", "one six"):
        assert encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]
