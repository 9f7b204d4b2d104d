"""Encoding, decoding and counting against the public libraries."""

import base64
import os
import random

import corpus_pipeline
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odd_rows import no_documents, odd_documents
from proxima.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_tokens, encode_texts
from proxima.llm.token_counts import PrefixCounter, count_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COUNTED = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    parts = "ab e thé ñ's'll\n\t .,!漢字🎉12"
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(800)]
    return made + ["", "a" * 3000, " " * 80 + "x", "th" * 900, "don't we'll 'r", "x<|endoftext|> <|endoftext|>  y"]


def test_encoding_equals_the_library_and_decodes_back(texts):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = BytePairCodec.from_file(RANKS)
    for text in texts:
        assert codec.encode(text) == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_counts_and_cuts_equal_the_library(texts):
    library = Tokenizer.from_file(COUNTED)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    counter = PrefixCounter.from_file(COUNTED)
    for text in texts:
        assert counter.count(text) == count(text)
    for text in texts[:300]:
        for limit in (0, 1, 4, 9):
            fitting = counter.fitting(text, limit)
            assert count(text[:fitting]) <= limit
            assert fitting == len(text) or count(text[: fitting + 1]) > limit


def test_prefix_counts_of_one_piece():
    library, counter = Tokenizer.from_file(COUNTED), PrefixCounter.from_file(COUNTED)
    word = "internationalisation"
    counts = counter.piece_counts(word.encode())
    assert list(counts) == [len(library.encode(word[:i]).ids) for i in range(len(word) + 1)]


def test_odd_rows(spark):
    codec, counter = BytePairCodec.from_file(RANKS), PrefixCounter.from_file(COUNTED)
    docs = odd_documents(spark)
    rows = decode_tokens(encode_texts(docs, codec), codec).collect()
    assert len(rows) == docs.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() and r.metrics for r in rows)
    assert all((r.n_tokens == 0) == (not r.text) for r in count_tokens(docs, counter, 10).collect())
    assert encode_texts(no_documents(spark), codec).count() == 0
    missing = encode_texts(docs, codec).selectExpr("cast(null as array<int>) as token_ids")
    assert {r.decoded for r in decode_tokens(missing, codec).collect()} == {None}


def test_last_stage_of_the_pipeline_decodes_what_it_encodes(spark):
    docs = odd_documents(spark)
    found = corpus_pipeline.add_token_ids(spark, docs, "")
    assert found.columns == [*docs.columns, "token_ids", "decoded_sha256"]
    assert found.filter(F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)).count() == docs.count()
