from __future__ import annotations

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from stintworks.llm.piece_model import NORMAL, PieceModel
from stintworks.llm.pieces import WINDOW, decode, encode
from stintworks.llm.queries import SCORED_PIECES_FILE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(tokenizer_path(SCORED_PIECES_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(SCORED_PIECES_FILE))


def assert_matches_library(spark, model, library, texts):
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    rows = encode(docs, model, keep=docs.columns, and_decode=True).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        ids = library.encode(text or "")
        assert (row["text"], row["ids"], row["decoded"]) == (
            text,
            ids,
            library.decode(ids) if ids else "",
        )


def test_encode_and_decode_match_sentencepiece(spark, model, library):
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in (*range(0xD800), *range(0xE000, 0x20000), 0x10FFFF)
    ]
    edge_case_fragments = [
        " ",
        "  ",
        "▁",
        "\n",
        "\t",
        "a",
        "in",
        "=",
        "-",
        "1",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "﻿",
        "�",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" " * count + word for count in range(40) for word in ("", "the", "\n")),
        random_prose(rng, 3000),
        "".join(characters),
        *("".join(rng.choices(edge_case_fragments, k=30)) for _ in range(300)),
    ]
    assert_matches_library(spark, model, library, texts)


def test_merges_match_sentencepiece_for_all_pieces_and_random_sequences(
    spark, model, library
):
    rng = random.Random(2)
    pieces = [
        surface.decode()
        for surface, kind in zip(model.surfaces, model.kinds)
        if kind == NORMAL
    ]
    random_texts = ["".join(rng.choices(pieces, k=2000)) for _ in range(20)]
    assert_matches_library(spark, model, library, ["\n".join(pieces), *random_texts])


def test_long_words_merge_across_window_boundaries(spark, model, library):
    rng = random.Random(3)
    units = (" ", "a", "=", "-", "ha", "abc", "*/", ".", "0", "東")
    texts = [
        *(
            "x" * shift + unit * (3 * WINDOW + shift) + "end"
            for unit in units
            for shift in (0, 1, 5)
        ),
        *(
            "".join(rng.choices(alphabet, k=4000))
            for alphabet in ("etaoinshr", "ab", "-=*", "ing")
        ),
        " " * 50_000 + "far",
    ]
    assert_matches_library(spark, model, library, texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(4)
    utf8_boundary_bytes = (
        0x20,
        0x41,
        0x80,
        0x8F,
        0x90,
        0x9F,
        0xA0,
        0xBF,
        0xC0,
        0xC2,
        0xE0,
        0xE2,
        0xED,
        0xEF,
        0xF0,
        0xF4,
        0xFF,
    )
    candidate_ids = [
        0,
        1,
        2,
        *map(library.piece_to_id, ("▁", "▁▁", "▁a", "in")),
        *model.byte_ids[list(utf8_boundary_bytes)].tolist(),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(5000)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(2)
    assert [row[0] for row in ids_df.select(decode("ids", model)).collect()] == list(
        map(library.decode, id_lists)
    )


def test_invalid_ids_decode_as_unknown_token(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(decode("ids", model)).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_handles_null_text_and_empty_input(spark, model):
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


def test_rejects_model_that_removes_extra_whitespace(tmp_path):
    # Append a synthetic second normalizer spec that enables field 4 (remove_extra_whitespaces).
    model_path = tmp_path / "changed.model"
    model_path.write_bytes(
        Path(tokenizer_path(SCORED_PIECES_FILE)).read_bytes()
        + bytes([3 << 3 | 2, 2, 4 << 3, 1])
    )
    with pytest.raises(ValueError, match="keep repeated spaces"):
        PieceModel.from_file(str(model_path))
