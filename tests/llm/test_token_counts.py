from __future__ import annotations

import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stintworks.llm import token_counts
from stintworks.llm.queries import SCORED_PIECES_FILE, tokenizer_path
from stintworks.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    add_conflicting_columns,
    words,
)


def build_reference_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    max_score = max(vocabulary.scores.values())
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, max_score) for piece in reserved), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def test_counts_match_reference_tokenizer(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(SCORED_PIECES_FILE)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ▁mark ",
        "The quick brown fox.",
        "𒀀𒀁 ᚠ",
        random_prose(random.Random(1), 3000),
        "x",
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    tokenizer = build_reference_tokenizer(vocabulary)
    counts = [
        row.n_tokens
        for row in count_tokens(docs, vocabulary, keep=docs.columns).collect()
    ]
    assert counts == [len(tokenizer.encode(text or "").ids) for text in texts]


def test_short_text_counts_match_sentencepiece_unigram_model():
    # The appended bytes set the model type to unigram. SentencePiece's float32 sums are exact only for short texts.
    path = tokenizer_path(SCORED_PIECES_FILE)
    rng = random.Random(2)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + b"\x12\x02\x18\x01"
    )
    count = token_counts._Viterbi(UnigramVocabulary.from_sentencepiece(path)).count
    texts = [words(rng, 8) for _ in range(300)]
    assert [sum(map(count, text)) for text in texts] == [
        len(tokenizer.encode(" ".join(text))) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0, -0.1]),
        min_size=1,
    ),
    st.booleans(),
    st.text("abéc ", max_size=14),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    token_count = sum(
        map(token_counts._Viterbi(vocabulary).count, token_counts._words(text))
    )
    assert token_count == len(build_reference_tokenizer(vocabulary).encode(text).ids)


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens(spark):
    vocabulary = UnigramVocabulary(
        {"▁ab": -2.0, "c": -1.0, "▁": -1.0, "a": -1.0, "bc": -1.0}
    )
    assert (
        count_tokens(make_documents(spark, ["abc"]), vocabulary).first().n_tokens == 3
    )
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_empty_vocabulary():
    with pytest.raises(ValueError):
        UnigramVocabulary({})
