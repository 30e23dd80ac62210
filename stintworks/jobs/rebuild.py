"""End-to-end pipeline from raw laps and telemetry to warehouse tables and published profiles."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintworks.functions.expressions import named_columns
from stintworks.jobs.load import calendar_facts, store_tables
from stintworks.jobs.publish import publish_profiles, read_profiles
from stintworks.operators.drivers import driver_profile
from stintworks.operators.enrichment import (
    SECTOR_SPEEDS,
    denormalize_laps,
    enrich_laps,
    get_valid_seasons,
)
from stintworks.operators.frames import union_by_name
from stintworks.sources.filesystem import Location
from stintworks.sources.tables import InputTables
from stintworks.sources.warehouse import LAP_TABLE, StoredTable, Warehouse

log = logging.getLogger(__name__)

STAGES = ("enrich", "denormalize", "load", "publish")


def rebuild_from_raw(
    spark: SparkSession, input_folder: str, output_folder: str, stamp: str
) -> DataFrame:
    """Run the stages not yet marked complete in the output folder, and return ``Rebuild.report``.

    Each output folder belongs to a single rebuild: reuse it to resume, and use a new one for new input.
    """
    rebuild = Rebuild(InputTables(spark, input_folder), output_folder, stamp)
    for stage in STAGES:
        rebuild.run(stage)
    return rebuild.report()


@dataclass(frozen=True)
class Rebuild:
    """Runs the rebuild ``STAGES``. Each stage reads the previous stage's stored output and overwrites its own."""

    tables: InputTables
    folder: str
    stamp: str

    def run(self, stage: str) -> None:
        """Run a stage unless its success marker exists. The marker is written last, so a retry overwrites partial output."""
        success_marker = Location(self.tables.spark, f"{self.folder}/_finished/{stage}")
        if success_marker.exists():
            log.info("Skipping the finished stage %s", stage)
            return
        stage_handlers = dict(
            zip(STAGES, (self._enrich, self._denormalize, self._load, self._publish))
        )
        stage_handlers[stage]()
        success_marker.write_text("")

    def report(self) -> DataFrame:
        """Return the load outcome and per-stage row counts for each season that has laps."""
        speed_expr = f"coalesce({', '.join(SECTOR_SPEEDS)})"
        stage_dfs = [
            self._enriched.read().select(
                "race_year", *named_columns(raw="true", speed=speed_expr)
            ),
            get_valid_seasons(self.tables.raw("race_events")).select(
                "race_year", *named_columns(sound="true")
            ),
            self._warehouse.table(LAP_TABLE)
            .read()
            .select("race_year", *named_columns(loaded="true")),
            read_profiles(self.tables.spark, self._profiles).select(
                "race_year", *named_columns(published="true")
            ),
        ]
        agg_columns = named_columns(
            outcome="if(count(sound) > 0, 'loaded', 'failed')",
            raw_laps="count(raw)",
            laps_with_speed="count(speed)",
            loaded_laps="count(loaded)",
            profiles="count(published)",
        )
        return (
            union_by_name(stage_dfs)
            .groupBy("race_year")
            .agg(*agg_columns)
            .filter("raw_laps > 0")
        )

    def _enrich(self) -> None:
        self._enriched.replace(
            enrich_laps(self.tables.typed("laps"), self.tables.typed("telemetry"))
        )

    def _denormalize(self) -> None:
        self._denormalized.replace(
            denormalize_laps(self._enriched.read(), calendar_facts(self.tables))
        )

    def _load(self) -> None:
        store_tables(self._denormalized.read(), self.tables, self._warehouse)

    def _publish(self) -> None:
        laps = self._warehouse.typed(LAP_TABLE)
        seasons = [
            row.race_year
            for row in self._denormalized.read()
            .select("race_year")
            .distinct()
            .collect()
        ]
        publish_profiles(
            driver_profile(laps, self._warehouse.typed("results")),
            seasons,
            self.stamp,
            self._profiles,
        )

    @property
    def _enriched(self) -> StoredTable:
        return StoredTable(self.tables.spark, f"{self.folder}/stages/enriched")

    @property
    def _denormalized(self) -> StoredTable:
        return StoredTable(self.tables.spark, f"{self.folder}/stages/denormalized")

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.tables.spark, f"{self.folder}/warehouse")

    @property
    def _profiles(self) -> str:
        return f"{self.folder}/profiles"
