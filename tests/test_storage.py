"""Tests for stored tables, keyed tables and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stintworks.sources import scratch
from stintworks.sources.stored_table import StoredTable
from stintworks.sources.table_version import Layout
from stintworks.sources.tables import SEASON_COLUMN, InputTables
from stintworks.sources.versions import PendingCommit
from tests.support import (
    get_executed_plan,
    get_input_files,
    collect_single_row,
    raw,
    collect_sorted_rows,
    settings,
)


class TestStoredTable:
    def test_recluster_preserves_rows_and_sorts_files(self, spark, tmp_path):
        df = spark.range(300).selectExpr(
            "id", "if(id % 7 = 0, NULL, string(id * 37 % 11)) AS code"
        )
        table = StoredTable(spark, str(tmp_path))
        table.replace(df)
        assert collect_single_row(table.check_order(["code"]))["rows_out_of_order"] > 0

        table.recluster(["code"])
        order = collect_single_row(table.check_order(["code"]))
        stats = collect_single_row(table.stats())
        assert (
            order["rows_out_of_order"],
            order["key_count"],
            stats["cluster_columns"],
        ) == (0, 12, "code")
        assert (
            order["size_bytes"]
            == stats["size_bytes"]
            == sum(f.stat().st_size for f in get_input_files(table.read()))
        )
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)

        with pytest.raises(ValueError, match="typo"):
            table.recluster(["typo"])
        assert table.read().count() == 300

    def test_hot_key_is_spread_over_multiple_files(self, spark, tmp_path):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            df = spark.range(0, 4_000, numPartitions=8).selectExpr("'hot' AS code")
            StoredTable(spark, str(tmp_path)).replace(df, Layout(cluster_by=("code",)))
        assert len(list(tmp_path.glob("*/*.parquet"))) >= 4

    def test_empty_partitioned_table_preserves_schema(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path))
        with pytest.raises(FileNotFoundError):
            table.read()
        table.replace(
            spark.createDataFrame([], "day date, laps bigint"),
            Layout(partition_by=("day",)),
        )
        assert table.read().dtypes == [("day", "date"), ("laps", "bigint")]

    def test_stats_use_parquet_footers_of_current_files(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path / "é 100%"))
        df = spark.range(90).selectExpr("id", "id % 3 AS day")
        table.replace(df, Layout(partition_by=("day",)))
        table.replace_groups(df.filter("id IN (1, 4)"), ["day"])
        assert "FileScan" not in get_executed_plan(table.stats())
        size = sum(file.stat().st_size for file in get_input_files(table.read()))
        assert collect_sorted_rows(table.stats()) == [("day", "", 62, 3, size)]


class TestChangingAStoredTable:
    ROWS = [(None, 2023), (None, 2024), (1, 2023), (2, 2024), (3, 2023), (3, 2024)]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path / "table"))
        table.replace(
            self.rows(spark, self.ROWS),
            Layout(partition_by=("day",), index_by=("season",)),
        )
        return table

    @staticmethod
    def rows(spark, rows):
        return spark.createDataFrame(rows, "day int, season int").coalesce(1)

    def test_replace_groups_rewrites_only_affected_files(self, spark, table):
        assert set(table.partitions_with(F.col("season") == 2024)) == {None, 2, 3}
        files_before = get_input_files(table.read())
        table.replace_groups(self.rows(spark, [(4, 2024), (4, 2024)]), ["season"])
        assert collect_sorted_rows(table.read()) == [
            (None, 2023),
            (1, 2023),
            (3, 2023),
            (4, 2024),
            (4, 2024),
        ]
        assert [
            file.parent.name for file in files_before & get_input_files(table.read())
        ] == ["day=1"]
        assert table.partitions_with(F.col("season") == 2024) == [4]

    def test_lookup_prunes_non_matching_files(self, spark, table):
        table.append(self.rows(spark, [(2, None), (5, 2023)]))
        matched_df = table.lookup(F.expr("season = 2023 AND day > 1"))
        assert (
            collect_sorted_rows(matched_df) == [(3, 2023), (5, 2023)]
            and len(get_input_files(matched_df)) == 2
        )
        table.replace_groups(self.rows(spark, [(6, None)]), ["season"])
        assert collect_sorted_rows(table.lookup(F.expr("season IS NULL"))) == [
            (6, None)
        ]

    def test_replace_writes_once_and_preserves_reader_snapshots(self, spark, table):
        snapshot_df = table.read()
        table.replace(self.rows(spark, [(9, 2025)]))
        assert collect_sorted_rows(snapshot_df) == self.ROWS and collect_sorted_rows(
            table.read()
        ) == [(9, 2025)]
        data_files = {
            file
            for file in Path(table.path).rglob("*.parquet")
            if "_index" not in file.parts
        }
        assert data_files == get_input_files(snapshot_df) | get_input_files(
            table.read()
        )
        assert set(map(Path, table.folder.superseded())) == {
            file.parents[1] for file in get_input_files(snapshot_df)
        }

    def test_second_concurrent_commit_fails(self, spark, table):
        with pytest.raises(FileExistsError), table.folder.change() as pending_commit:
            staging_dir = pending_commit.new_folder(pending_commit.version)
            table.append(self.rows(spark, [(5, 2025)]))
            pending_commit.commit([pending_commit.version])
        assert (
            collect_sorted_rows(table.read()) == [*self.ROWS, (5, 2025)]
            and not staging_dir.exists()
        )

    def test_failed_write_leaves_table_unchanged(self, table):
        failing_df = table.read().withColumn(
            "day", F.expr("int(raise_error('made-up fault'))")
        )
        for write in (
            lambda: table.replace(failing_df),
            lambda: table.replace_groups(failing_df, ["season"]),
        ):
            with pytest.raises(Exception, match="made-up fault"):
                write()
            assert collect_sorted_rows(table.read()) == self.ROWS

    @pytest.mark.parametrize("step", ["recluster", "replace_groups", "append"])
    def test_interrupted_commit_leaves_table_unchanged(
        self, spark, table, monkeypatch, step
    ):
        def crash_during_commit(pending_commit, *_, **__):
            table.folder.manifest_file(pending_commit.number).write_text(
                '{"made up": "a manifest cut sh'
            )
            raise KeyboardInterrupt

        df = self.rows(spark, [(7, 2024)])
        arguments = {
            "recluster": [["season"]],
            "replace_groups": [df, ["season"]],
            "append": [df],
        }
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(PendingCommit, "commit", crash_during_commit)
            patched.setattr(PendingCommit, "discard", lambda _: None)
            getattr(table, step)(*arguments[step])
        assert collect_sorted_rows(table.read()) == self.ROWS
        table.append(self.rows(spark, [(5, 2025)]))
        assert collect_sorted_rows(table.read()) == [*self.ROWS, (5, 2025)]


def test_stream_from_imported_table_skips_replaced_files(spark, tmp_path):
    tables = InputTables(spark, str(tmp_path / "tables"))
    for readings in ([(2022, 1.0), (2023, 2.0)], [(2023, 3.0)]):
        df = raw(
            spark,
            "weather",
            [
                {"race_year": season, "air_temp": air_temp}
                for season, air_temp in readings
            ],
        )
        tables.replace_seasons("weather", df.withColumn(SEASON_COLUMN, df.race_year))
    writer = tables.stream("weather").writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "copy")).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "copy")), "race_year", "air_temp"
    ) == [(2022, 1.0), (2023, 3.0)]


class TestWorkingFolders:
    @staticmethod
    def session(master):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={"spark.master": master}, sparkContext=context)

    def test_scratch_path_is_under_checkpoint_dir(self, spark):
        assert scratch.new_scratch_path(spark, "test").startswith(
            spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
        )

    def test_checkpoint_dir_is_required_except_in_local_mode(self):
        assert Path(
            scratch.new_scratch_path(self.session("local[2]"), "test")
        ).parent.is_dir()
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
            scratch.new_scratch_path(self.session("yarn"), "test")

    def test_scratch_is_removed_on_success_and_kept_on_failure(self, spark):
        with scratch.scratch_folder(spark, "test") as success_dir:
            pass
        with pytest.raises(ZeroDivisionError), scratch.scratch_folder(
            spark, "test"
        ) as failure_dir:
            raise ZeroDivisionError
        assert not Path(success_dir).exists()
        assert Path(failure_dir).exists()
