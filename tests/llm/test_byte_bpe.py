import base64
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.bpe_words import SPLIT_PATTERN
from ledgerline.llm.byte_bpe import BytePairCodec
from ledgerline.llm.queries import (
    BYTE_PAIR_RANKS,
    byte_pair_round_trip,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_prose,
    read_sample_texts,
    sha256,
    write_corpus,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    lines = Path(get_tokenizer_path(BYTE_PAIR_RANKS)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(codec, texts):
    return codec.encode_shard(pa.array(texts)).to_pylist()


def test_token_ids_match_tiktoken_and_round_trip(spark, samples, tmp_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        generate_prose(Random(1), 10_000),
    ]
    texts += read_sample_texts(samples)
    report = byte_pair_round_trip(spark, write_corpus(tmp_path, texts))
    for text, actual in zip(
        texts, collect_by_doc_id(report, *report.columns[1:]), strict=True
    ):
        ids = library.encode_ordinary(text or "")
        assert actual == (len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))


@settings(database=None, deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("ab -\n\xa0'srel0"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_shards(codec, library, texts):
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_encoding_matches_tiktoken_for_all_tokens_and_characters(codec, library, ranks):
    rng = Random(2)
    tokens = [token.decode(errors="ignore") for token in ranks]
    texts = tokens + [token + rng.choice(tokens).strip() for token in tokens]
    characters = (
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts += [f"{char}'s  {char}" for char in characters] + [
        "a" * n for n in range(1, 40)
    ]
    mismatches = [
        t
        for t, ids in zip(texts, encode_texts(codec, texts))
        if ids != library.encode_ordinary(t)
    ]
    assert mismatches[:5] == []


def test_unknown_ids_and_null_decode_to_null(spark):
    rows = [(0, [104, 256]), (1, []), (2, None), (3, [104, 999]), (4, [None])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = encoded.withColumn(
        "bytes", BytePairCodec(BYTE_VOCAB | {b"ey": 256}).decode("ids")
    )
    assert collect_by_doc_id(decoded, "bytes") == [b"hey", b"", None, None, None]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="merge order"):
        BytePairCodec(BYTE_VOCAB | {b"abc": 256, b"ab": 257})
