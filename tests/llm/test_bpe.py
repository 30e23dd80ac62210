from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from stintworks.llm.bpe import BpeModel, decode, encode
from stintworks.llm.queries import BPE_FILE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> BpeModel:
    return BpeModel.from_file(tokenizer_path(BPE_FILE))


def test_encode_and_decode_match_reference_tokenizer(spark, model):
    rng = random.Random(1)
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    ]
    edge_case_fragments = [
        "'",
        "s",
        "'ll",
        " ",
        "́",
        " ",
        "\x85",
        "Σ",
        "İ",
        "1",
        "!",
        "<|endoftext|>",
        "<|",
        "</w>",
        "a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "We're here; it's 12,345.6 <|startoftext|>one<|endoftext|><|endoftext|> <|ENDOFTEXT|>",
        "aaa aaaa aaaaa !!!!!!! ....... hahahahaha",
        random_prose(rng, 3000),
        "".join(rng.choices("etaoinshr", k=5000)),
        " ".join(
            f"{character} a{character}b 1{character}!"
            for character in characters[:0x400]
        ),
        *("".join(rng.choices(characters, k=40)) for _ in range(100)),
        *("".join(rng.choices(edge_case_fragments, k=30)) for _ in range(200)),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "ids"
    )
    rows = (
        encode(docs, model, keep=docs.columns)
        .select("ids", decode("ids", model))
        .collect()
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    expected_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert list(map(tuple, rows)) == [
        (ids, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for ids in expected_ids
    ]


def test_plain_text_round_trips(spark, model):
    text = "the undercut works when fresh tyres outweigh traffic"
    decoded = (
        encode(make_documents(spark, [text]), model)
        .select(decode("ids", model))
        .first()[0]
    )
    assert decoded.replace(" ", "").replace("</w>", " ").strip() == text


def test_decode_skips_null_and_out_of_range_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 256],)], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(decode("ids", model)).collect()] == [
        "",
        "",
        "! !</w>",
    ]


def test_handles_null_text_and_empty_dataframe(spark, model):
    assert list(
        map(
            tuple,
            encode(make_documents(spark, [None]), model, and_decode=True).collect(),
        )
    ) == [(0, [], "")]
    assert (
        encode(make_documents(spark, []), model).select(decode("ids", model)).collect()
        == []
    )


def test_rejects_tokenizer_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word-end suffix"):
        BpeModel.from_file(tokenizer_path("byte_bpe_50k.json"))
