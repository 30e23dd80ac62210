from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stintworks.llm.parcels import BucketJob, group_by_bucket
from stintworks.llm.words import Words
from tests.llm.corpora import make_documents


def make_sum_job(column: str, n_buckets: int, settled_from: int) -> BucketJob:
    """Build a job that sums `column` by value modulo `n_buckets`; values >= `settled_from` bypass aggregation."""

    def emit(batch):
        values = batch[column].to_numpy()
        return pa.table({"bucket": values % n_buckets, "total": values})

    def combine(entries):
        is_final = entries["total"].to_numpy() >= settled_from
        return entries.filter(is_final), entries.filter(~is_final)

    def finish(entries):
        return pa.table(
            {
                "bucket": np.unique(entries["bucket"]),
                "total": [np.sum(entries["total"].to_numpy())],
            }
        )

    return BucketJob(
        emit, combine, finish, n_buckets, 1 << 20, "bucket long, total long"
    )


@pytest.mark.parametrize("fan_out", [3, 100])
def test_buckets_are_complete_regardless_of_shuffle_count(spark, fan_out):
    def run_jobs(*jobs):
        return sorted(
            map(
                tuple,
                group_by_bucket(
                    make_documents(spark, [""] * 102), *jobs, fan_out=fan_out
                ).collect(),
            )
        )

    first_job = make_sum_job("doc_id", 20, settled_from=100)
    assert run_jobs(first_job) == sorted(
        [(bucket, 5 * bucket + 200) for bucket in range(20)] + [(0, 100), (1, 101)]
    )
    assert run_jobs(first_job, make_sum_job("total", 10, settled_from=10**6)) == [
        (0, 2550),
        (1, 101),
        (5, 2500),
    ]


def test_word_hashes_depend_on_every_byte_but_not_on_context():
    distinct_words = [
        "a",
        "a\0",
        "\0a",
        "abcdefgh",
        "abcdefghi",
        "abcdefghABCDEFGH",
        "ABCDEFGHabcdefgh",
        "é" * 500,
    ]
    words = Words.between_spaces(
        pa.array([" ".join(distinct_words), "", "\t".join(reversed(distinct_words))])
    )
    hashes = words.hashes().tolist()
    assert words.strings().to_pylist() == distinct_words + distinct_words[::-1]
    assert len(set(hashes)) == len(distinct_words) and hashes == hashes[::-1]
