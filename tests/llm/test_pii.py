"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stintworks.llm import pii
from stintworks.llm.pii import DisclosureRules, redact, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    add_conflicting_columns,
    words,
)

CARD_NUMBER = "4111 1111 1111 1111"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def terms_of(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text.lower()))


def find_disclosing_terms(texts: list[str], rules: DisclosureRules) -> list[set[str]]:
    """Return the terms in each text that disclose one of its entities, by scoring every entity-term pair."""
    terms = list(map(terms_of, texts))
    entities = [
        {(kind, text[start:end]) for kind, start, end in entity_spans(text)}
        for text in texts
    ]
    entity_terms = [
        terms_of(" ".join(value for _, value in doc_entities))
        for doc_entities in entities
    ]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    docs_by_kind = defaultdict(set)
    for doc_id in range(len(texts)):
        for term in terms[doc_id]:
            docs_by_term[term].add(doc_id)
        for entity in entities[doc_id]:
            docs_by_entity[entity].add(doc_id)
            docs_by_kind[entity[0]].add(doc_id)

    def compute_pmi_ratio(n_both: float, n_term: int, n_protected: int) -> float:
        return math.log(n_both * len(texts) / (n_term * n_protected)) / math.log(
            len(texts) / n_protected
        )

    def score_disclosure(entity: tuple[str, str], term: str) -> float:
        shared_docs = docs_by_entity[entity] & docs_by_term[term]
        n_term = len(docs_by_term[term])
        kind_docs = docs_by_kind[entity[0]]
        same_frequency_overlaps = [
            len(term_docs & kind_docs)
            for term_docs in docs_by_term.values()
            if len(term_docs) == n_term
        ]
        kind_score = max(
            0,
            compute_pmi_ratio(
                sum(same_frequency_overlaps) / len(same_frequency_overlaps),
                n_term,
                len(kind_docs),
            ),
        )
        evidence = len(shared_docs) + len({texts[doc_id] for doc_id in shared_docs}) - 1
        weight = (
            1
            if any(term in entity_terms[doc_id] for doc_id in shared_docs)
            else min(1, evidence / rules.full_evidence)
        )
        entity_score = compute_pmi_ratio(
            len(shared_docs), n_term, len(docs_by_entity[entity])
        )
        return weight * entity_score + (1 - weight) * min(entity_score, kind_score)

    return [
        {
            term
            for term in doc_terms
            if any(
                score_disclosure(entity, term) >= rules.max_disclosure
                for entity in doc_entities
            )
        }
        for doc_terms, doc_entities in zip(terms, entities)
    ]


@pytest.mark.parametrize("threshold", [0.95, 0.61])
def test_term_spans_match_brute_force_scoring(spark, threshold):
    rng = random.Random(2)
    identities = [
        (f"Name{n}", f"{words(rng, 1)[0]}x{n}@example.org" if n % 2 else f"10.0.0.{n}")
        for n in range(40)
    ]
    texts = []
    for _ in range(250):
        parts = words(rng, 12)
        for name, entity in rng.sample(identities, rng.choice([0, 0, 0, 1, 2])):
            parts += rng.choice([[name, entity]] * 4 + [[name], [entity]])
        texts += [", ".join(rng.sample(parts, len(parts)))] * rng.choice(
            [1, 1, 1, 1, 2, 4]
        )
    rules = DisclosureRules(max_disclosure=threshold)
    expected = [
        [
            match.span()
            for match in re.finditer(r"[^\W_]+", text)
            if match[0].lower() in disclosing_terms
            and not any(
                start <= match.start() and match.end() <= end
                for _, start, end in entity_spans(text)
            )
        ]
        for text, disclosing_terms in zip(texts, find_disclosing_terms(texts, rules))
    ]
    rows = collect_by_doc_id(sanitise(make_documents(spark, texts), rules))
    assert [
        [span[1:] for span in rows[n].spans if span.kind == "term"]
        for n in range(len(texts))
    ] == expected
    assert sum(map(len, expected)) > 100


def test_text_with_many_recurring_entities_does_not_skew_partitions(spark, monkeypatch):
    partition_counts = Counter()
    paired_terms = set()
    original_cooccurrences = pii._meetings

    def cooccurrences_spy(*args):
        df = original_cooccurrences(*args)
        partition_counts.update(
            dict(df.groupBy(F.spark_partition_id()).count().collect())
        )
        paired_terms.update(row.term for row in df.select("term").distinct().collect())
        return df

    monkeypatch.setattr(pii, "_meetings", cooccurrences_spy)
    entries = [f"{i:04}name is box{i}@example.org" for i in range(1000)]
    rows = collect_by_doc_id(
        redact(make_documents(spark, [" ".join(entries), *entries]))
    )
    assert rows[0].text == " ".join(["[REMOVED] is [EMAIL]"] * 1000)
    assert (
        partition_counts.total() == 1000 * 2000 + 2000
        and max(partition_counts.values()) < partition_counts.total() / 3
    )
    assert paired_terms.isdisjoint({"is", "example", "org"})


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        *"@.+- _a1é🏁\n",
        "25",
        "256",
        "007",
        "1.2.",
        "b.c",
        "(555) ",
        "+1 ",
        "1234",
        CARD_NUMBER,
        "x@y.z",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "0001.2.3.255",
        f"{CARD_NUMBER} 1",
        "+1234567",
        "+12345678",
        "+1234567890123456",
    ]
    rows = collect_by_doc_id(
        sanitise(make_documents(spark, texts), DisclosureRules(max_disclosure=2))
    )
    assert [list(map(tuple, rows[i].spans)) for i in range(len(texts))] == list(
        map(entity_spans, texts)
    )
    assert {span.kind for row in rows.values() for span in row.spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_disclosing_terms_are_generalised_or_removed(spark):
    # "Theodora" and "Xyzzy" occur only with one address. The prefix "the" is common; no other word starts with "xyz".
    disclosing_texts = [
        f"🏁 note {word}: the Theodora of Xyzzy is at tq@example.org"
        for word in ("one", "two", "three")
    ]
    duplicate_texts = ["Quillon is at solo@example.org"] * 5
    clean_texts = [
        f"note {word}: the end of this is at hand"
        for word in ("one", "two", "three") * 10
    ]
    rows = collect_by_doc_id(
        sanitise(
            make_documents(spark, disclosing_texts + duplicate_texts + clean_texts)
        )
    )

    assert rows[0].text == "🏁 note one: the the* of [REMOVED] is at [EMAIL]"
    assert [
        (span.kind, disclosing_texts[0][span.start : span.end])
        for span in rows[0].spans
    ] == [
        ("email", "tq@example.org"),
        ("term", "Theodora"),
        ("term", "Xyzzy"),
    ]
    assert {rows[i].text for i in range(3, 8)} == {"[REMOVED] is at [EMAIL]"}
    assert [(rows[8 + i].text, rows[8 + i].spans) for i in range(30)] == [
        (text, []) for text in clean_texts
    ]


def test_entity_in_single_text_falls_back_to_kind_level_score(spark):
    # Here, terms with document frequency 1 occur only with addresses; those with frequency 2 mostly occur elsewhere.
    texts = ["Quillon is at solo@example.org", "Brevik is at desk@example.org"] + [
        "Lunch is at noon@example.org"
    ] * 2
    clean_texts = [f"word{i} is at hand" for i in range(20)] * 2
    rows = collect_by_doc_id(redact(make_documents(spark, texts + clean_texts)))
    assert [rows[i].text for i in range(4)] == ["[REMOVED] is at [EMAIL]"] * 2 + [
        "Lunch is at [EMAIL]"
    ] * 2


def test_protects_rare_entities_in_corpus_with_many_rare_terms(spark):
    cases = [
        ("Quillon is at quillon@example.org", "[REMOVED] is at [EMAIL]"),
        *[
            (
                f"Brevik is at 10.0.0.7{punctuation}",
                f"[REMOVED] is at [IP]{punctuation}",
            )
            for punctuation in "!?"
        ],
        *[("Vexmoor is at +1 555 0100 200", "[REMOVED] is at [PHONE]")] * 3,
        ("Lunch is at noon@example.org", "Lunch is at [EMAIL]"),
    ]
    clean_texts = [f"one{i} two{i // 2} three{i // 3} is at hand" for i in range(60)]
    rows = collect_by_doc_id(
        redact(make_documents(spark, [text for text, _ in cases] + clean_texts))
    )
    assert [rows[i].text for i in range(len(rows))] == [
        text for _, text in cases
    ] + clean_texts


def test_preserves_common_terms_when_every_text_contains_an_address(spark):
    texts = [f"{i:03}name is at box{i}@example.org" for i in range(20)]
    assert {row.text for row in redact(make_documents(spark, texts)).collect()} == {
        "[REMOVED] is at [EMAIL]"
    }


def test_threshold_is_fraction_of_entity_information_content(spark):
    # Of 48 documents, 3 contain the address and 6 contain the term, so the disclosure score is log(8) / log(16) = 0.75.
    texts = (
        [f"Vexmoor 10.0.0.1 {punctuation}" for punctuation in "!?;"]
        + ["vexmoor"] * 3
        + ["other"] * 42
    )
    docs = make_documents(spark, texts)
    redacted_texts = [
        collect_by_doc_id(redact(docs, DisclosureRules(max_disclosure=threshold)))[
            0
        ].text
        for threshold in (0.74, 0.76)
    ]
    assert redacted_texts == ["[REMOVED] [IP] !", "Vexmoor [IP] !"]


def test_frequent_address_does_not_cross_join_texts_and_terms(spark, monkeypatch):
    row_counts = []
    original_replacements = pii._replacements

    def replacements_spy(*args):
        df = original_replacements(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(pii, "_replacements", replacements_spy)
    # A third of the texts share one address, and each of 100 names co-occurs with it in three of them.
    footers = [f"{i // 3:03}name{'!?;'[i % 3]} desk@example.org" for i in range(300)]
    rows = collect_by_doc_id(
        redact(make_documents(spark, footers + ["desk example org"] * 600))
    )
    assert [rows[i].text for i in range(300)] == [
        f"[REMOVED]{punctuation} [EMAIL]" for punctuation in "!?;"
    ] * 100
    assert row_counts == [300]


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark):
    long_runs = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + "@"]
    cases = [(text, text) for text in [*EDGE_CASE_TEXTS, *long_runs]] + [
        ("é x@" + "a." * 50_000 + "b é", "é [EMAIL] é"),
        ("é 10.0.0.1; " * 20_000, "é [IP]; " * 20_000),
        (
            f"call +1 555 0100.1.2.3@example.org or {CARD_NUMBER}.",
            "call [PHONE][EMAIL] or [CARD].",
        ),
    ]
    docs = make_documents(
        spark, [text for text, _ in cases * 2], [None, 1] * len(cases)
    )
    docs = add_conflicting_columns(docs, "spans", "row", "digest", "edits")
    result_df = redact(docs)
    assert result_df.columns == docs.columns
    assert sorted((row.text for row in result_df.collect()), key=repr) == sorted(
        (text for _, text in cases * 2), key=repr
    )
    assert {tuple(row)[2:] for row in result_df.collect()} == {("mine",) * 4}


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = sanitise(
        spark.range(0).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    )
    assert result_df.collect() == []
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )
