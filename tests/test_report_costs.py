"""Storing reports for many race days must not require a task per partition or an extra scan to count rows."""

from __future__ import annotations
from stintworks.sources.stored_table import StoredTable
from stintworks.sources.table_version import Layout
from tests.support import collect_sorted_rows, tasks_started


def test_partition_discovery_uses_fewer_tasks_than_partitions(spark, tmp_path):
    num_partitions = 40 + 4 * spark.sparkContext.defaultParallelism
    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(
        spark.range(num_partitions).selectExpr("id", "id AS day"), Layout(("day",))
    )
    with tasks_started(spark) as task_counts:
        df = table.read()
    assert 0 < sum(task_counts) < num_partitions / 2
    assert collect_sorted_rows(df, "id", "day") == [
        (n, n) for n in range(num_partitions)
    ]
