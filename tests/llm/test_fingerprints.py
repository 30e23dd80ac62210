from __future__ import annotations

import base64
import hashlib
import random
from itertools import groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stintworks.llm.fingerprints import edit_distance, fingerprint, likeness
from stintworks.llm.words import hash_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_prose,
    add_conflicting_columns,
)


def compute_fingerprints(spark, texts) -> list[str]:
    return [
        row.fingerprint for row in fingerprint(make_documents(spark, texts)).collect()
    ]


def compute_similarities(spark, pairs) -> list[float]:
    return [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(likeness("a", "b"))
        .collect()
    ]


def reference_signature(data: bytes, block_size: int) -> str:
    """Compute the piecewise hash signature with the textbook byte-by-byte algorithm."""
    chunks, padded, start = [], bytes(6) + data, 0
    for end in range(1, len(data) + 1):
        rolling_hash = 1
        for byte in padded[end - 1 : end + 6]:
            rolling_hash = (rolling_hash + byte) * 0x9E3779B1 % 2**32
        if rolling_hash < 2**32 // block_size or end == len(data):
            chunks.append(data[start:end])
            start = end
    characters = []
    for _, chunk in dict.fromkeys(zip([None, *chunks], chunks)):
        chunk_hash = int(
            hash_spans(
                np.frombuffer(chunk, np.uint8), np.array([0]), np.array([len(chunk)])
            )[0]
        )
        characters.append(base64.b64encode(chunk_hash.to_bytes(8, "big")).decode()[0])
    return "".join(
        characters
        if block_size == 1
        else (character for character, _ in groupby(characters))
    )


def reference_fingerprint(text: str) -> str:
    data, block_size = text.encode(), 3
    while 64 * block_size < len(text):
        block_size *= 2
    fields = [
        str(block_size),
        finest := reference_signature(data, block_size),
        reference_signature(data, 2 * block_size),
    ]
    while 0 < len(finest) < 8 and block_size > 1:
        block_size //= 2
        fields.append(finest := reference_signature(data, block_size))
    return ":".join([*fields, hashlib.blake2b(data, digest_size=8).hexdigest()])


def test_repetitive_texts_match_their_edits_but_not_each_other(spark):
    rng = random.Random(7)
    units = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) + " "
        for _ in range(200)
    }
    texts = [
        (unit * 10_000)[:10_000]
        for unit in (*sorted(units), "=", random_prose(rng, 1) + " ")
    ]
    fingerprints = compute_fingerprints(spark, texts)
    edited = compute_fingerprints(
        spark, [f"{text[:5000]}#{text[5001:]}" for text in texts]
    )
    edited_scores, unrelated_scores = (
        compute_similarities(spark, list(zip(fingerprints, others)))
        for others in (edited, fingerprints[97:] + fingerprints[:97])
    )
    assert len(set(fingerprints)) == len(texts)
    assert (
        0.5 < min(edited_scores)
        and max(edited_scores) < 1
        and np.mean(edited_scores) > 0.75
    )
    assert max(unrelated_scores) < 0.6 and np.mean(unrelated_scores) < 0.1


def test_similarity_is_null_for_malformed_fingerprints(spark):
    (valid,) = compute_fingerprints(spark, ["Some text."])
    assert (
        compute_similarities(spark, [("", valid), (valid, "3:A"), ("x:::", "x:::")])
        == [None] * 3
    )


def test_similarity_decreases_with_larger_edits(spark):
    rng = random.Random(1)
    text = random_prose(rng, 90)
    other = random_prose(rng, 90)
    midpoint = len(text) // 2
    versions = [text, f"New start. {text}", text[:midpoint] + other[midpoint:], other]
    fingerprints = compute_fingerprints(spark, versions)
    identical, inserted, half_replaced, unrelated = compute_similarities(
        spark, [(fingerprints[0], value) for value in fingerprints]
    )
    assert (identical, unrelated) == (1, 0)
    assert inserted > 0.9 and 0.3 < half_replaced < 0.75


def test_compares_texts_against_previous_fingerprints(spark):
    text = random_prose(random.Random(5), 50)
    (previous,) = compute_fingerprints(spark, [text])
    rows = [(0, text, previous), (1, "Something else.", previous), (2, text, None)]
    result_df = fingerprint(
        spark.createDataFrame(rows, "doc_id long, text string, was string"),
        against="was",
    )
    assert [row.likeness for row in result_df.collect()] == [1, 0, None]


def test_text_is_similar_to_its_first_half_across_block_sizes(spark):
    text = "".join(random.Random(2).choices("etaoinshr ", k=200_000))
    full, half, prefix = compute_fingerprints(
        spark, [text, text[: len(text) // 2], text[:500]]
    )
    assert int(full.split(":")[0]) == 2 * int(half.split(":")[0])
    pairs = [(full, half), (half, full), (full, prefix), (full, None)]
    forward, reverse, incompatible, missing = compute_similarities(spark, pairs)
    assert forward == reverse > 0.5
    assert (incompatible, missing) == (0, None)


def test_suffix_affects_fingerprint_of_long_or_repetitive_text(spark):
    bodies = (
        random_prose(random.Random(3), 4000),
        "abcdefghijklmnopqrstuvwxyz0123456789 " * 3000,
    )
    fingerprints = compute_fingerprints(
        spark,
        [body + suffix for body in bodies for suffix in ("One.", "Two.", "Three.")],
    )
    assert len(set(fingerprints[:3])) > 1 and len(set(fingerprints[3:])) > 1
    assert max(map(len, fingerprints)) < 270


def test_fingerprint_covers_entire_body_after_repetitive_prefix(spark):
    rng = random.Random(6)
    body, other = (random_prose(rng, 400)[:17_000] for _ in range(2))
    bodies = (body, f"{body[:9000]}#{body[9001:]}", other)
    # At this text length both words trigger a chunk boundary, so the prefixes repeat one, two and zero chunks.
    prefixes = (
        "gisafe " * 300,
        "gisafe lozuru " * 150,
        "".join(f"gisafe {i} " for i in range(140)),
    )
    fingerprints = [
        compute_fingerprints(spark, [prefix + text for text in bodies])
        for prefix in prefixes
    ]
    edited_scores, replaced_scores = (
        compute_similarities(spark, [(row[0], row[version]) for row in fingerprints])
        for version in (1, 2)
    )
    assert all(0.95 < score < 1 for score in edited_scores)
    assert replaced_scores[:2] == [0, 0] and replaced_scores[2] < edited_scores[2]
    _, fine, coarse, _ = compute_fingerprints(spark, [body])[0].split(":")
    assert all(
        f"{fine[1:]}:" in row[0] and row[0].split(":")[2].endswith(coarse[1:])
        for row in fingerprints
    )


def test_fingerprint_is_independent_of_other_rows_and_columns(spark):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *(random_prose(rng, size) for size in range(1, 30))] * 3
    rng.shuffle(texts)
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "fingerprint"
    )
    pairs = {
        (row.text, row.fingerprint)
        for row in fingerprint(docs, keep=docs.columns).collect()
    }
    assert len(pairs) == len(set(texts))
    assert pairs == {(text, reference_fingerprint(text or "")) for text in texts}
    assert reference_fingerprint("").startswith("3:::")
    assert compute_fingerprints(spark, []) == []


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(right):
            row.append(prev_row[j] if a == b else 1 + min(row[-1], prev_row[j + 1]))
    assert edit_distance(left, right) == row[-1]
