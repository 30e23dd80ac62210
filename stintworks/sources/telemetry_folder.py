"""Read a folder of per-driver telemetry files, either delivered by sites or exported by this library."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stintworks.operators.frames import union_by_name
from stintworks.sources import deliveries
from stintworks.sources.csv_files import CsvFolder
from stintworks.sources.deliveries import TelemetryLayout
from stintworks.sources.headers import HeaderMapper, own_name

# Directory layout under a single site's ``telemetry`` folder.
SINGLE_SITE_LAYOUT = TelemetryLayout(
    "{season}/*/telemetry_*.csv", r"\A({season})/([^/]+)/telemetry_([^/]+)\.csv\z"
)

EXPORT_LAYOUT = TelemetryLayout(
    "race_year={season}/event_dir=*/driver=*/part-*.csv",
    r"\Arace_year=({season})/event_dir=([^/]+)/driver=([^/]+)/part-[^/]*\.csv\z",
    by_spark=True,
)

LAYOUTS = (deliveries.DELIVERED, SINGLE_SITE_LAYOUT, EXPORT_LAYOUT)


@dataclass(frozen=True)
class TelemetryFolder:
    """Reads telemetry files in any of the ``LAYOUTS``, optionally filtered by season. A folder may mix layouts."""

    folder: CsvFolder
    seasons: Sequence[int] | None = None
    heading: HeaderMapper = own_name

    def files(self) -> DataFrame:
        """List all files, including empty ones, with ``file_path``, the three keys and any validation ``problem``."""
        return union_by_name(
            deliveries.telemetry_files(self.folder, self.seasons, self.heading, layout)
            for layout in self._layouts()
        )

    def samples(self) -> DataFrame:
        """Read typed samples from all valid files, with each sample's file path in ``source_file``."""
        return union_by_name(
            deliveries.read_telemetry_files(
                self.folder,
                self.seasons,
                heading=self.heading,
                layout=layout,
                source_file="file_path",
            )
            for layout in self._layouts()
        )

    def _layouts(self) -> Sequence[TelemetryLayout]:
        return [
            layout
            for layout in LAYOUTS
            if self.folder.may_hold(layout.pattern(self.seasons))
        ] or LAYOUTS[:1]
