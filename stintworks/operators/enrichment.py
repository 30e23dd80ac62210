"""Build the wide lap table by enriching laps with sector metrics and event attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.functions.expressions import explode_rows, identifier, named_columns
from stintworks.functions.names import to_folder_name
from stintworks.operators import lap_traces, sectors
from stintworks.operators.events import EVENT_ATTRIBUTES, with_event_facts
from stintworks.operators.lap_filters import IS_RACE
from stintworks.operators.schema_checks import require_schema
from stintworks.partitioning import prepare_for_skew_join, compute_partition_count
from stintworks.schemas import (
    EVENT_KEY,
    LAPS,
    RACE_EVENTS,
    SECTORS,
    SPLIT_CLOCKS,
    TELEMETRY_LAP_KEY,
    TableSchema,
)

SECTOR_SPEEDS = tuple(f"sector{sector}_speed_avg" for sector in SECTORS)

# Schema of the wide lap table (90 columns).
WIDE_LAPS = TableSchema(
    {
        **LAPS.types,
        **{
            f"sector{sector}_{metric}": dtype
            for sector in SECTORS
            for metric, dtype in sectors.METRIC_TYPES.items()
        },
        **{name: RACE_EVENTS.types[name] for name in EVENT_ATTRIBUTES},
    }
)

# Target number of (sample, timing row) pairs per task, small enough to sort in memory.
PAIRS_PER_TASK = 750_000

_SECTOR_BOUNDS = {
    1: ("NULL", "split1_us"),
    2: ("split1_us", "split2_us"),
    3: ("split2_us", "NULL"),
}


def enrich_laps(
    laps: DataFrame,
    telemetry: DataFrame,
    metrics: Sequence[str] = sectors.ALL_METRICS,
    pairs_per_trace: int = lap_traces.PAIRS_PER_TRACE,
) -> DataFrame:
    """Add ``sector<N>_<metric>`` columns to every lap; the default is all 17 metrics, or 51 columns.

    Telemetry covers races only, so non-race laps get nulls, as do sectors without samples.

    Laps and samples are each shuffled once, and metrics are computed on the co-partitioned data. An eager job over
    their keys sizes that shuffle and detects skewed laps exceeding ``pairs_per_trace``. Those are scanned separately
    and distributed across tasks.
    """
    keyed_laps = laps.withColumn("event_dir", F.expr(to_folder_name("event_name")))
    workload = lap_traces.measure_workload(keyed_laps, telemetry, pairs_per_trace)
    num_partitions = compute_partition_count(laps, workload.pairs, PAIRS_PER_TASK)
    if not workload.crowded_classes:
        return _enrich_from_traces(keyed_laps, telemetry, metrics, num_partitions)
    skewed_laps = keyed_laps.filter(workload.is_crowded).drop("event_dir")
    channels = sectors.get_required_channels(metrics)
    samples = sectors.lap_samples(
        telemetry.filter(workload.is_crowded),
        sectors.lap_versions(skewed_laps),
        channels,
    )
    unskewed = _enrich_from_traces(
        keyed_laps.filter(~workload.is_crowded),
        telemetry.filter(~workload.is_crowded),
        metrics,
        num_partitions,
    )
    return unskewed.unionByName(with_sector_metrics(skewed_laps, samples, metrics))


def with_sector_metrics(
    laps: DataFrame, samples: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``enrich_laps``, using the precomputed ``lap_samples`` of these laps."""
    metrics_df = sectors.sector_metrics(sectors.explode_sectors(samples), metrics)
    pivot_exprs = {
        f"sector{n}": f"first(struct({', '.join(metrics)})) FILTER (WHERE sector = {n})"
        for n in SECTORS
    }
    flatten_exprs = (
        f"{sector}.{metric} AS {sector}_{metric}"
        for sector in pivot_exprs
        for metric in metrics
    )
    return _aggregate_and_join_by_version(laps, metrics_df, pivot_exprs).selectExpr(
        *map(identifier, laps.columns), *flatten_exprs
    )


def unpivot_sector_metrics(enriched_laps: DataFrame) -> DataFrame:
    """Unpivot sector metrics into three rows per race lap version, with the source row count in ``lap_rows``."""
    metric_columns = [
        f"sector{sector}_{metric}"
        for sector in SECTORS
        for metric in sectors.ALL_METRICS
    ]
    sector_rows = explode_rows(
        {
            "sector": f"{n}L",
            "lap_rows": "lap_rows",
            **{metric: f"sector{n}_{metric}" for metric in sectors.ALL_METRICS},
        }
        for n in SECTORS
    )
    split_columns = named_columns(
        split1_us="sector1_session_time", split2_us="sector2_session_time"
    )
    return (
        enriched_laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY, "driver", "lap_number", *split_columns)
        .agg(
            *named_columns(
                lap_rows="count(*)",
                **{column: f"max({column})" for column in metric_columns},
            )
        )
        .select(*sectors.LAP_VERSION_KEY, sector_rows)
    )


def with_sector_speeds(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Add the three ``SECTOR_SPEEDS`` columns, the only telemetry metrics the analyses need.

    The values match ``enrich_laps`` but take one pass over the shuffled samples instead of two. A sector with no
    end time stops at the lap's last timestamp. To avoid computing that up front, such laps are pre-aggregated per
    timestamp, and the last timestamp's contribution is subtracted afterwards.
    """
    partial_aggs, avg_exprs = {}, {}
    for sector, (start, end) in _SECTOR_BOUNDS.items():
        speed_expr = f"if(session_time >= coalesce({start}, 0) AND coalesce(session_time < {end}, true), speed, NULL)"
        partial_aggs |= {
            f"{func}_{sector}": f"{func}({speed_expr})" for func in ("sum", "count")
        }
        total, count = (
            _sector_total_expr(f"{func}_{sector}", sector) for func in ("sum", "count")
        )
        avg_exprs[f"sector{sector}_speed_avg"] = f"try_divide({total}, {count})"
    version_key = [*TELEMETRY_LAP_KEY, "split1_us", "split2_us"]
    partial_totals = (
        sectors.join_versions(
            telemetry, sectors.lap_versions(laps).select(version_key).distinct()
        )
        .groupBy(
            *version_key,
            *named_columns(
                instant="if(split1_us + split2_us IS NULL, session_time, NULL)"
            ),
        )
        .agg(*named_columns(**partial_aggs))
    )
    return _aggregate_and_join_by_version(laps, partial_totals, avg_exprs)


def get_valid_seasons(calendar: DataFrame) -> DataFrame:
    """Return the seasons whose calendar lists every event exactly once."""
    return (
        calendar.groupBy("race_year")
        .agg(*named_columns(sound="count(*) = count(DISTINCT event_name)"))
        .filter("sound")
        .select("race_year")
    )


def denormalize_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter laps to valid seasons and add their event attributes.

    A season whose calendar is missing or has duplicate events is excluded entirely, without blocking other seasons.
    Within a valid season, laps with no matching event are kept with null attributes.
    """
    require_schema(
        calendar,
        {name: RACE_EVENTS.types[name] for name in (*EVENT_KEY, *EVENT_ATTRIBUTES)},
        "the calendar",
    )
    # Safe to broadcast: there is only one value per season.
    valid_laps = laps.join(
        F.broadcast(get_valid_seasons(calendar)), "race_year", "semi"
    )
    return with_event_facts(valid_laps, calendar).select(
        *laps.columns, *EVENT_ATTRIBUTES
    )


def _enrich_from_traces(
    laps: DataFrame, telemetry: DataFrame, metrics: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add the same columns as ``enrich_laps`` to non-skewed laps that already have ``event_dir``."""
    join_keys = ["lap_hash", *TELEMETRY_LAP_KEY]
    channels = sectors.get_required_channels(metrics)

    def repartition_by_lap(df: DataFrame) -> DataFrame:
        return df.select("*", *named_columns(lap_hash=sectors.LAP_HASH)).repartition(
            num_partitions, *join_keys
        )

    traces = lap_traces.collect_traces(
        repartition_by_lap(telemetry), join_keys, channels
    )
    lap_columns = [
        identifier(column) for column in laps.columns if column != "event_dir"
    ]
    joined = repartition_by_lap(laps).join(traces.hint("merge"), join_keys, "left")
    return lap_traces.compute_trace_metrics(
        joined.select(
            *lap_columns, *named_columns(lap_trace=f"if({IS_RACE}, lap_trace, NULL)")
        ),
        metrics,
        SPLIT_CLOCKS,
    )


def _sector_total_expr(column: str, sector: int) -> str:
    """Build SQL that sums a partial aggregate over a lap, excluding the last timestamp if the sector's end is null."""
    if sector == SECTORS[-1]:
        return f"sum({column})"
    return f"(sum({column}) - coalesce(max_by({column}, if(split{sector}_us IS NULL, instant, NULL)), 0))"


def _aggregate_and_join_by_version(
    laps: DataFrame, details: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate ``details`` by lap version and left join the result to the race laps of that version.

    Null splits use the sentinel -1 in the join key. With an equi-join on the grouping keys, Spark knows the join
    cannot fan out and prunes it, including the telemetry scans, from any branch that reads none of its columns.
    """
    split_keys = named_columns(
        split1_key="coalesce(split1_us, -1)", split2_key="coalesce(split2_us, -1)"
    )
    aggregated = prepare_for_skew_join(
        details.groupBy(*TELEMETRY_LAP_KEY, *split_keys).agg(
            *named_columns(**aggregates)
        )
    )
    key_exprs = {
        "event_dir": to_folder_name("event_name"),
        "split1_key": f"if({IS_RACE}, coalesce(sector1_session_time, -1), NULL)",
        "split2_key": "coalesce(sector2_session_time, -1)",
    }
    keyed_laps = laps.select("*", *named_columns(**key_exprs))
    return keyed_laps.join(
        aggregated, [*TELEMETRY_LAP_KEY, "split1_key", "split2_key"], "left"
    ).drop(*key_exprs)
