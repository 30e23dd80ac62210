"""Information-theoretic PII sanitisation (after Sanchez, Batet and Viejo), implemented in pure Spark SQL.

Regexes detect the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers. Masking them is
not enough if a co-occurring term identifies them, as a surname may identify an e-mail address. Given the document
frequencies of an entity ``c``, a term ``t`` and their co-occurrence, the term's disclosure score is

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

This is the fraction of the entity's information that the term reveals, and is 1 if the term never occurs without the
entity. Wherever the two co-occur and the score reaches a threshold, the term is generalised to its prefix, provided
that the prefix is too common to reach the threshold itself. Otherwise the term is redacted.

Every entity is tested, however rare. A single co-occurrence is weak evidence, though: any rare term would appear to
fully disclose every entity in its text. Low-evidence scores are therefore shrunk towards a prior: how much all terms
with the same document frequency disclose about the entity's kind. The prior is high when such terms only occur with,
say, e-mail addresses, and low when they are spread across the corpus.

Processing is keyed by a digest of the text, so duplicate texts are analysed once and document ids are not used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import literal, literal_list
from stintworks.llm.frames import unpack_row, store, text_or_empty, pack_row
from stintworks.partitioning import (
    prepare_for_skew_join,
    get_shuffle_partition_count,
    allow_skew_split,
    repartition_by_hash,
)
from stintworks.sources.scratch import scratch_folder, new_scratch_path

# Regexes for the protected entities. The lookbehinds and possessive quantifiers do not change what matches: they stop
# Java's regex engine from rescanning long runs and from overflowing its stack on them.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_KIND = "term"
SPAN_KINDS = (*PATTERNS, TERM_KIND)
REDACTION_PLACEHOLDER = "[REMOVED]"

# Each text gets one salt per PAIRS_PER_SALT term-entity pairs, capped at _SALTS_PER_PARTITION per shuffle partition.
PAIRS_PER_SALT = 50_000
_SALTS_PER_PARTITION = 16

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LUHN_SUM_EXPR = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + CAST(
    IF(place % 2 = 1, substring(digits, -place, 1), translate(substring(digits, -place, 1), '123456789', '246813579'))
    AS INT))"""
_IS_VALID_EXPR = f"""CASE
    WHEN kind = 'email' THEN true
    WHEN kind = 'ip' THEN value RLIKE {literal("^" + "[.]".join([_OCTET_PATTERN] * 4) + "$")}
    WHEN kind = 'phone' THEN length(digits) BETWEEN 8 AND 15
    WHEN length(digits) BETWEEN 16 AND 19 THEN {_LUHN_SUM_EXPR} % 10 = 0
END"""

# Every entity contains a digit or an at sign, so texts with neither skip both the regex scan and the shuffle.
_ENTITY_PREFILTER = "text RLIKE '[0-9@]'"
_DIGEST_EXPR = "unhex(substring(sha2(text, 256), 1, 32)) AS digest"
_OFFSET_COLUMNS = ("start", "end", "byte_start", "byte_end")


@dataclass(frozen=True)
class DisclosureRules:
    """The disclosure threshold, the smoothing strength and the prefix length kept when a term is generalised.

    Each document containing both the term and the entity, including duplicates, adds one point of evidence, and each
    distinct text after the first adds another. The pair's own score has weight ``points / full_evidence``, capped at 1,
    and the prior for the entity's kind has the remainder. A term that appears inside an entity in its text, such as a
    name in an e-mail address, is not a chance co-occurrence and gets full weight.
    """

    max_disclosure: float = 0.95
    full_evidence: int = 3
    stem_length: int = 3


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Return every row with its ``text`` sanitised, plus the ``spans`` of the original text that were replaced.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted in ``SPAN_KINDS``
    order, then by start. An entity is replaced with a tag for its kind, such as ``[EMAIL]``. Each kind is matched
    independently, leftmost first, so spans of different kinds can overlap. A match that fails validation is discarded
    entirely.

    Texts without entities, including null and empty ones, are unchanged and have no spans. Texts are scanned in full
    regardless of length. Duplicate rows count as separate documents and are all kept. Other columns pass through, null
    or not, except that an existing ``spans`` column is overwritten. Empty input gives empty output.
    """
    sanitised = _sanitise_rows(docs, rules)
    return unpack_row(sanitised, text=F.col("text"), spans=F.col("spans"))


def redact(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """Like :func:`sanitise`, but return exactly the columns of ``docs``."""
    return unpack_row(_sanitise_rows(docs, rules), text=F.col("text"))


def _sanitise_rows(docs: DataFrame, rules: DisclosureRules) -> DataFrame:
    detections = _detect_pii(docs.select(text_or_empty()), rules)
    rows = docs.select(pack_row(), text_or_empty())
    empty_spans = F.array().cast(detections.schema["spans"].dataType)
    candidates = (
        rows.filter(_ENTITY_PREFILTER)
        .selectExpr("row", _DIGEST_EXPR)
        .join(detections, "digest", "left")
    )
    return candidates.select(
        "row",
        F.when(F.isnull("edits"), F.col("row.text"))
        .otherwise(_apply_edits("make_valid_utf8(row.text)"))
        .alias("text"),
        F.coalesce("spans", empty_spans).alias("spans"),
    ).union(
        rows.filter(f"NOT {_ENTITY_PREFILTER}").select("row", "row.text", empty_spans)
    )


def _detect_pii(texts: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Return the ``spans`` and replacement ``edits`` of each text that contains an entity, keyed by digest."""
    spark = texts.sparkSession
    candidates = texts.filter(_ENTITY_PREFILTER).selectExpr(_DIGEST_EXPR, "text")
    with scratch_folder(spark, "personal-data") as folder:
        entities = store(_extract_entities(candidates), f"{folder}/entities")
        mentions = store(_build_entity_mentions(entities), f"{folder}/mentions")
        pii_texts = allow_skew_split(
            candidates.join(mentions, "digest", "left_semi")
        ).dropDuplicates(["digest"])
        pii_texts = store(pii_texts, f"{folder}/exposed")
        frequencies = store(_document_frequencies(texts), f"{folder}/frequencies")

        n_documents = texts.count()
        vocabulary = store(
            _build_vocabulary(pii_texts, entities, frequencies), f"{folder}/vocabulary"
        )
        priors = store(
            _compute_disclosure_priors(vocabulary, mentions, frequencies, n_documents),
            f"{folder}/kinds",
        )
        cooccurrences = _meetings(vocabulary, mentions, n_documents, rules, folder)
        disclosures = _compute_disclosures(cooccurrences, priors, n_documents, rules)
        revealing = store(
            _find_revealing_terms(disclosures, frequencies, n_documents, rules),
            f"{folder}/revealing",
        )
        replacements = store(
            _replacements(cooccurrences, revealing), f"{folder}/replacements"
        )
        spans = entities.selectExpr(
            "digest",
            "kind",
            *_OFFSET_COLUMNS,
            "concat('[', upper(kind), ']') AS replacement",
        )
        spans = spans.union(_find_term_spans(pii_texts, replacements))
        return store(
            _group_spans_by_text(spans), new_scratch_path(spark, "personal-data-spans")
        )


def _extract_matches(
    texts: DataFrame, patterns: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Return one row per regex match, with its index and the characters and bytes since the previous match ended."""
    stack_args = ", ".join(
        f"{literal(kind)}, regexp_extract_all(text, {literal(pattern)}, 0), split(text, {literal(pattern)})"
        for kind, pattern in patterns.items()
    )
    return (
        texts.selectExpr(
            "digest",
            *passthrough_columns,
            f"stack({len(patterns)}, {stack_args}) AS (kind, value, gap)",
        )
        .selectExpr(
            "digest",
            *passthrough_columns,
            "kind",
            "posexplode(arrays_zip(value, gap)) AS (number, found)",
        )
        .filter("found.value IS NOT NULL")
        .selectExpr(
            "digest",
            *passthrough_columns,
            "kind",
            "number",
            "found.value AS value",
            "length(found.gap) + length(found.value) AS chars",
            "octet_length(found.gap) + octet_length(found.value) AS bytes",
        )
    )


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY digest, kind ORDER BY number ROWS UNBOUNDED PRECEDING)"
    return matches.selectExpr(
        "*", f"sum(chars) {window} AS end", f"sum(bytes) {window} AS byte_end"
    ).selectExpr(
        "*",
        "end - length(value) AS start",
        "byte_end - octet_length(value) AS byte_start",
    )


def _extract_entities(texts: DataFrame) -> DataFrame:
    """Return the valid matches per distinct text, with the text's row count (``copies``), entity hash and value."""
    matches = _extract_matches(texts, PATTERNS)
    normalised_value = (
        "CASE kind WHEN 'email' THEN lower(value) WHEN 'ip' THEN value ELSE digits END"
    )
    return (
        _add_match_offsets(
            matches.groupBy(*matches.columns).agg(F.count("*").alias("copies"))
        )
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .filter(_IS_VALID_EXPR)
        .selectExpr(
            "digest",
            "copies",
            "kind",
            *_OFFSET_COLUMNS,
            f"xxhash64(kind, {normalised_value}) AS entity",
            "value",
        )
    )


def _build_entity_mentions(entities: DataFrame) -> DataFrame:
    """Return the distinct text-entity pairs, with each entity's document frequency ``n_entity``.

    Entities of the same kind that occur in exactly the same texts have identical statistics, so only one representative
    is kept. This avoids cross joining a list of thousands of addresses with every term in its text.
    """
    mentions = entities.select("digest", "copies", "kind", "entity").distinct()
    representatives = (
        mentions.groupBy("kind", "entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.expr("bit_xor(xxhash64(digest)) AS set"),
        )
        .groupBy("kind", "set", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return mentions.join(representatives.select("entity", "n_entity"), "entity")


def _explode_distinct_terms(column: str) -> str:
    words = f"array_distinct(regexp_extract_all({column}, {literal(_TERM_PATTERN)}, 0))"
    return f"explode(array_distinct(transform({words}, word -> lower(word)))) AS term"


def _document_frequencies(texts: DataFrame) -> DataFrame:
    return (
        texts.selectExpr(_explode_distinct_terms("text"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )


def _build_vocabulary(
    texts: DataFrame, entities: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each text's distinct terms with ``n_term``; ``spelt`` flags those that appear in one of its entities."""
    term_sources = texts.selectExpr("digest", "text", "false AS spelt").union(
        entities.selectExpr("digest", "value", "true")
    )
    return (
        repartition_by_hash(term_sources, "digest")
        .selectExpr("digest", _explode_distinct_terms("text"), "spelt")
        .groupBy("digest", "term")
        .agg(F.max("spelt").alias("spelt"))
        .join(frequencies, "term")
    )


def _meetings(
    vocabulary: DataFrame,
    mentions: DataFrame,
    n_documents: int,
    rules: DisclosureRules,
    folder: str,
) -> DataFrame:
    """Return each text's term-entity co-occurrences, pruning pairs that their document frequencies rule out.

    The co-occurrence count cannot exceed the entity's document frequency, so terms above a certain frequency cannot
    reach the threshold. A text with many terms and entities has a large join fan-out for its size in bytes. Spark
    cannot detect that skew, so the join is salted.
    """
    # Add 1 to the bound so that rounding cannot prune a term that lies exactly on it.
    max_frequency_expr = (
        f"1 + n_entity * pow({n_documents} / n_entity, 1 - {rules.max_disclosure})"
    )
    mentions = mentions.withColumn("commonest", F.expr(max_frequency_expr))
    text_stats = mentions.groupBy("digest").agg(
        F.max("commonest").alias("bound"), F.count("*").alias("entities")
    )
    rare_terms = store(
        vocabulary.join(text_stats, "digest").filter("n_term <= bound"),
        f"{folder}/rare-terms",
    )

    salt_count_expr = f"least(ceil(sum(entities) / {PAIRS_PER_SALT}), {_SALTS_PER_PARTITION * get_shuffle_partition_count(rare_terms)})"
    salt_counts = rare_terms.groupBy("digest").agg(
        F.expr(f"{salt_count_expr} AS salts")
    )
    terms = rare_terms.join(salt_counts, "digest").selectExpr(
        *vocabulary.columns, "pmod(xxhash64(term), salts) AS salt"
    )
    entities = mentions.join(salt_counts, "digest").selectExpr(
        *mentions.columns, "explode(sequence(0, salts - 1)) AS salt"
    )
    join_keys = ["digest", "salt"]
    return (
        repartition_by_hash(terms, *join_keys)
        .join(repartition_by_hash(entities, *join_keys), join_keys)
        .filter("n_term <= commonest")
    )


def _normalised_pmi(frequency_column: str, n_documents: int) -> str:
    """Return SQL for PMI over information content. It is null if the item is in every document (zero information)."""
    return (
        f"1 + try_divide(ln(n_both / n_term), ln({n_documents} / {frequency_column}))"
    )


def _compute_disclosure_priors(
    vocabulary: DataFrame, mentions: DataFrame, frequencies: DataFrame, n_documents: int
) -> DataFrame:
    """Compute the prior ``of_kind``: how much the average term of frequency ``n_term`` discloses about each kind."""
    text_kinds = mentions.select("digest", "copies", "kind").distinct()
    return (
        vocabulary.join(text_kinds, "digest")
        .groupBy("kind", "n_term")
        .agg(F.sum("copies").alias("meetings"))
        .join(frequencies.groupBy("n_term").agg(F.count("*").alias("terms")), "n_term")
        .join(
            F.broadcast(
                text_kinds.groupBy("kind").agg(F.sum("copies").alias("n_kind"))
            ),
            "kind",
        )
        .withColumn("n_both", F.expr("meetings / terms"))
        .selectExpr(
            "kind",
            "n_term",
            f"greatest(0, coalesce({_normalised_pmi('n_kind', n_documents)}, 1)) AS of_kind",
        )
    )


def _compute_disclosures(
    meetings: DataFrame, priors: DataFrame, n_documents: int, rules: DisclosureRules
) -> DataFrame:
    """Compute the smoothed ``disclosure`` of pairs whose raw score reaches the threshold; smoothing only lowers it."""
    evidence_weight = (
        f"IF(spelt, 1, least(1, (n_both + texts - 1) / {rules.full_evidence}))"
    )
    return (
        meetings.groupBy("entity", "kind", "n_entity", "term", "n_term")
        .agg(
            F.sum("copies").alias("n_both"),
            F.count("*").alias("texts"),
            F.max("spelt").alias("spelt"),
        )
        .withColumn("own", F.expr(_normalised_pmi("n_entity", n_documents)))
        .filter(F.col("own") >= rules.max_disclosure)
        .join(priors, ["kind", "n_term"])
        .selectExpr(
            "entity",
            "n_entity",
            "term",
            f"own - (1 - {evidence_weight}) * greatest(0, own - of_kind) AS disclosure",
        )
    )


def _find_revealing_terms(
    disclosures: DataFrame,
    frequencies: DataFrame,
    n_documents: int,
    rules: DisclosureRules,
) -> DataFrame:
    """Return the terms that reach the threshold for each entity, and whether their ``stem`` is a safe replacement.

    A stem discloses at most its own information content, and is at least as frequent as its most frequent term.
    """
    stem = F.substring("term", 1, rules.stem_length).alias("stem")
    stem_frequencies = frequencies.groupBy(stem).agg(F.max("n_term").alias("n_stem"))
    max_information = f"{rules.max_disclosure} * ln({n_documents} / n_entity)"
    return (
        disclosures.filter(F.col("disclosure") >= rules.max_disclosure)
        .select("entity", "n_entity", "term", stem)
        .join(prepare_for_skew_join(stem_frequencies), "stem")
        .selectExpr(
            "entity",
            "term",
            "stem",
            f"stem != term AND ln({n_documents} / n_stem) < {max_information} AS generalised",
        )
    )


def _replacements(meetings: DataFrame, revealing: DataFrame) -> DataFrame:
    """Return the replacement for each revealing term in each text.

    The stem is used only if it is safe for every entity that the term reveals in that text. Joining on both entity and
    term limits each text to its own terms: an address in a common footer has very many texts and revealing terms.
    """
    return (
        meetings.join(revealing, ["entity", "term"])
        .groupBy("digest", "term")
        .agg(
            F.expr(
                f"IF(every(generalised), concat(min(stem), '*'), {literal(REDACTION_PLACEHOLDER)}) AS replacement"
            )
        )
    )


def _find_term_spans(texts: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return the offsets of the terms to replace, scanning only the texts that contain one.

    A text is far smaller than its exploded terms, so texts are shuffled first and offsets are computed within each
    partition. A 4,096-bit Bloom filter per text, with one bit set per replaced term, prunes terms before the join.
    """
    word_index = "hash(term) & 63"
    bit_mask = "shiftleft(1L, shiftright(hash(term), 6) & 63)"
    bloom_filters = (
        replacements.groupBy("digest", F.expr(f"{word_index} AS word"))
        .agg(F.expr(f"bit_or({bit_mask}) AS bits"))
        .groupBy("digest")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS screen"))
    )
    terms = (
        _extract_matches(
            repartition_by_hash(texts, "digest").join(bloom_filters, "digest"),
            {TERM_KIND: _TERM_PATTERN},
            "screen",
        )
        .withColumn("term", F.lower("value"))
        .withColumn(
            "hits", F.expr(f"(try_element_at(screen, {word_index}) & {bit_mask}) != 0")
        )
    )
    candidates = _add_match_offsets(terms.drop("screen")).filter("hits")
    return candidates.join(replacements, ["digest", "term"]).selectExpr(
        "digest", "kind", *_OFFSET_COLUMNS, "replacement"
    )


def _group_spans_by_text(spans: DataFrame) -> DataFrame:
    """Aggregate spans and edits per text. A span covered by earlier ones needs no edit, and is dropped if a term."""
    window_order = "byte_start, byte_end DESC, rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    edit_expr = "IF(byte_end > covered, (covered, byte_start, replacement), NULL)"
    sorted_spans = "sort_array(collect_list(struct(rank, start, end, kind)))"
    return (
        spans.withColumn(
            "rank", F.expr(f"array_position(array({literal_list(SPAN_KINDS)}), kind)")
        )
        .withColumn(
            "covered",
            F.expr(
                f"coalesce(max(byte_end) OVER (PARTITION BY digest ORDER BY {window_order}), 0)"
            ),
        )
        .filter(f"kind != {literal(TERM_KIND)} OR byte_end > covered")
        .groupBy("digest")
        .agg(
            F.expr(
                f"transform({sorted_spans}, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end)) AS spans"
            ),
            F.expr(f"sort_array(collect_list({edit_expr})) AS edits"),
            F.max("byte_end").alias("edited_bytes"),
        )
    )


def _apply_edits(text: str) -> Column:
    """Apply ``edits`` to a text. It is evaluated once and sliced as bytes, so that each slice does not rescan it."""
    segments = """transform(edits, edit -> concat(
        CAST(substring(content, edit.covered + 1, edit.byte_start - edit.covered) AS STRING), edit.replacement))"""
    edited_text = f"concat(array_join({segments}, ''), CAST(substring(content, edited_bytes + 1) AS STRING))"
    return F.expr(
        f"transform(array(CAST({text} AS BINARY)), content -> {edited_text})[0]"
    )
