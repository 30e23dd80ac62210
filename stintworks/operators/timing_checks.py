"""Cross-check timing and telemetry: timestamp order, samples within lap bounds, and speed trap readings in range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stintworks.functions.expressions import explode_rows, literal, named_columns
from stintworks.functions.names import to_folder_name
from stintworks.operators.frames import union_by_name
from stintworks.operators.lap_filters import IS_RACE
from stintworks.operators.sectors import IN_SECTOR, LAP_VERSION_KEY, lap_samples
from stintworks.schemas import EVENT_KEY

# Speed trap column for each sector.
SPEED_TRAPS = {1: "speed_i1", 2: "speed_i2", 3: "speed_fl"}

# A lap's timestamp columns, in their required chronological order.
CLOCK_COLUMNS = (
    "lap_start_time",
    "sector1_session_time",
    "sector2_session_time",
    "sector3_session_time",
    "lap_end_time",
)

_CHECKS = {
    "clock_order": "bigint(is_disordered)",
    "samples_in_lap": "stray_samples",
    "speed_traps": "traps_outside",
}


def check_lap_timing(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Run the timing checks on each race lap, deduplicating on the checked values and counting rows in ``copies``.

    A null timestamp never fails a check, and a speed trap is compared only if its sector has speed data. ``trap_gap``
    is the sum of each compared trap reading minus its sector's maximum speed.
    """
    non_null_times = f"array_compact(array({', '.join(CLOCK_COLUMNS)}))"
    derived_cols = named_columns(
        split1_us="sector1_session_time",
        split2_us="sector2_session_time",
        event_dir=to_folder_name("event_name"),
        is_disordered=f"{non_null_times} != sort_array({non_null_times})",
    )
    race_laps = laps.filter(
        f"{IS_RACE} AND driver IS NOT NULL AND lap_number IS NOT NULL"
    ).select(
        *EVENT_KEY,
        "driver",
        "lap_number",
        "lap_start_time",
        "lap_end_time",
        *SPEED_TRAPS.values(),
        *derived_cols,
    )
    timings = race_laps.groupBy(*race_laps.columns).agg(
        *named_columns(copies="count(*)")
    )
    speed_bounds = {
        f"{agg_func}_{sector}": f"{agg_func}(if({in_sector} AND session_time IS NOT NULL, speed, NULL))"
        for sector, in_sector in IN_SECTOR.items()
        for agg_func in ("min", "max")
    }

    def sum_over_traps(template: str) -> str:
        return " + ".join(
            f"coalesce({template.format(trap=trap, n=sector)}, 0)"
            for sector, trap in SPEED_TRAPS.items()
        )

    # Union in each timing row with null sample columns, so that laps without telemetry are also checked.
    return (
        union_by_name([lap_samples(telemetry, timings, ["speed"]), timings])
        .groupBy(*timings.columns)
        .agg(
            *named_columns(
                stray_samples="count_if(session_time < lap_start_time OR session_time > lap_end_time)",
                **speed_bounds,
            )
        )
        .select(
            *LAP_VERSION_KEY,
            "copies",
            "is_disordered",
            "stray_samples",
            *named_columns(
                traps_compared=sum_over_traps(
                    "bigint({trap} IS NOT NULL AND max_{n} IS NOT NULL)"
                ),
                traps_outside=sum_over_traps(
                    "bigint({trap} > max_{n} OR {trap} < min_{n})"
                ),
                trap_gap=sum_over_traps("{trap} - max_{n}"),
            ),
        )
    )


def failed_timing_checks(check_results: DataFrame) -> DataFrame:
    """Return one row per lap and ``failed_check``, with the maximum ``faults`` count across the lap's rows."""
    checks = explode_rows(
        {"failed_check": literal(name), "faults": faults_expr}
        for name, faults_expr in _CHECKS.items()
    )
    failures = check_results.select(*EVENT_KEY, "driver", "lap_number", checks).filter(
        "faults > 0"
    )
    return failures.groupBy(*EVENT_KEY, "driver", "lap_number", "failed_check").agg(
        *named_columns(faults="max(faults)")
    )


def timing_checks_by_driver(check_results: DataFrame) -> DataFrame:
    """Aggregate the output of ``check_lap_timing`` per driver and race. Duplicate rows count towards the totals."""
    return check_results.groupBy(*EVENT_KEY, "driver").agg(
        *named_columns(
            lap_rows="sum(copies)",
            disordered_laps="sum(if(is_disordered, copies, 0))",
            **{
                column: f"sum(copies * {column})"
                for column in ("stray_samples", "traps_compared", "traps_outside")
            },
            avg_trap_gap="try_divide(sum(copies * trap_gap), sum(copies * traps_compared))",
        )
    )
