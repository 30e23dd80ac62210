"""Collocation mining: find phrases whose parts are strongly associated at every split point.

A split into parts with frequencies ``l`` and ``r`` scores ``a * a / (l * r)``, where ``a`` is the phrase frequency.
This is the symmetric conditional probability, ``P(right | left) * P(left | right)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import named_columns, window_clause
from stintworks.llm.frames import store
from stintworks.llm.phrase_counts import CountingPlan, count_frequent_phrases
from stintworks.sources.scratch import scratch_folder, new_scratch_path

SCORE_SCALE = 1_000_000

_RANK_ORDER = "score DESC, a DESC, phrase"

# The top phrases per language are selected in stages, with this many hash buckets in each stage.
_TOP_K_BUCKET_COUNTS = (1024, 32, 1)


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    subsumption_percent: int = 50,
    plan: CountingPlan = CountingPlan(),
) -> DataFrame:
    """Return the ``top_k`` collocations per ``lang``, scored by ``score_phrases``, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by byte order. ``n`` is the language's total word count.
    See ``count_frequent_phrases`` for tokenization and the handling of nulls, long texts, duplicate rows, extra columns
    and empty input.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "phrase-counts") as folder:
        phrases = count_frequent_phrases(docs, folder, plan)
        word_totals = phrases.filter("n_words = 0").select(
            "lang", *named_columns(n="count")
        )
        top_phrases = _top_k_per_language(
            score_phrases(phrases, subsumption_percent), top_k
        ).join(word_totals, "lang")
        return store(
            top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
            new_scratch_path(spark, "phrases"),
        )


def score_phrases(phrases: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases from ``count_frequent_phrases``.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score``. The score is the minimum over all splits, with ties
    going to the earliest split, computed exactly in integer millionths. A phrase is dropped if a longer frequent phrase
    containing it accounts for at least ``subsumption_percent`` of its occurrences.
    """
    multiword = phrases.filter("n_words > 1").withColumn(
        "words", F.split("phrase", " ")
    )

    def subphrase_sql(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    # A phrase is never more frequent than its subphrases, so only one-word extensions need to be checked.
    subphrases_expr = f"explode(array({subphrase_sql('1', 'n_words - 1')}, {subphrase_sql('2', 'n_words - 1')}))"
    extension_counts = multiword.filter("n_words > 2").select(
        "lang", "count", *named_columns(phrase=subphrases_expr)
    )
    extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        *named_columns(around="max(count)")
    )
    unsubsumed = multiword.join(extension_counts, ["lang", "phrase"], "left").filter(
        f"around IS NULL OR 100 * {_cast_to_decimal('around')} < {subsumption_percent} * {_cast_to_decimal('count')}"
    )

    part_counts = (
        unsubsumed.select(
            "*", *named_columns(a="count", cut="explode(sequence(1, n_words - 1))")
        )
        .select(
            "*",
            F.expr(
                f"posexplode(array({subphrase_sql('1', 'cut')}, {subphrase_sql('cut + 1', 'n_words')})) AS (side, part)"
            ),
        )
        .select("lang", "phrase", "a", "cut", "side", "part")
        .join(
            phrases.select("lang", "count", *named_columns(part="phrase")),
            ["lang", "part"],
        )
    )
    score_expr = f"({SCORE_SCALE} * {_cast_to_decimal('a')} * {_cast_to_decimal('a')}) div ({_cast_to_decimal('l')} * {_cast_to_decimal('r')})"
    return (
        part_counts.groupBy("lang", "phrase", "a", "cut")
        .agg(
            *named_columns(
                l="max(if(side = 0, count, NULL))", r="max(if(side = 1, count, NULL))"
            )
        )
        .groupBy("lang", "phrase", "a")
        .agg(*named_columns(weakest=f"min(struct({score_expr} AS score, cut, l, r))"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS DECIMAL(19, 0))"


def _top_k_per_language(phrases: DataFrame, top_k: int) -> DataFrame:
    for n_buckets in _TOP_K_BUCKET_COUNTS:
        rank_expr = f"bigint(row_number() {window_clause('lang', f'pmod(hash(phrase), {n_buckets})', order_by=_RANK_ORDER)})"
        phrases = phrases.withColumn("rank", F.expr(rank_expr)).filter(
            F.col("rank") <= top_k
        )
    return phrases
