"""Stream-stream join of laps and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stintworks.functions.durations import to_whole_minutes
from stintworks.functions.expressions import named_columns
from stintworks.operators.lap_filters import LapRules, clean_laps
from stintworks.schemas import LAPS, SESSION_KEY, WEATHER, TableSchema
from stintworks.sources.tables import normalise_types
from stintworks.streaming.runner import checkpoint_path

LAP_WEATHER_SCHEMA = TableSchema.of("""
    race_year bigint, event_name string, driver string, lap_number bigint, compound string, lap_seconds bigint,
    session_minute bigint, reading_us bigint, track_temp double, air_temp double, humidity double, wind_speed double
    """)


def join_lap_weather(
    laps: DataFrame, weather: DataFrame, folder: str, num_salts: int = 16
) -> DataStreamWriter:
    """Build a job that joins each clean lap to the weather readings of its start minute, in any arrival order.

    The file sink's commit log ensures each joined row is appended exactly once. A stateful join cannot adapt to skew,
    so each lap gets one salt and readings are replicated to all salts. Never change ``num_salts`` for a given folder.
    """
    valid_laps = clean_laps(normalise_types(laps, LAPS), LapRules(since=None))
    readings = normalise_types(weather, WEATHER).withColumnRenamed(
        "session_time", "reading_us"
    )
    lap_salt_expr = (
        f"pmod(hash(driver, lap_number, lap_start_time, lap_time), {num_salts})"
    )
    all_salts_expr = f"explode(sequence(0, {num_salts - 1}))"
    joined_df = valid_laps.select(
        "*",
        *named_columns(
            session_minute=to_whole_minutes("lap_start_time"), salt=lap_salt_expr
        ),
    ).join(
        readings.select(
            "*",
            *named_columns(
                session_minute=to_whole_minutes("reading_us"), salt=all_salts_expr
            ),
        ),
        [*SESSION_KEY, "session_minute", "salt"],
    )
    writer = joined_df.select(*LAP_WEATHER_SCHEMA.types).writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/pairs", checkpointLocation=checkpoint_path(folder)
    )


def read_lap_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Read the joined lap and weather rows that the job has committed."""
    return spark.read.schema(LAP_WEATHER_SCHEMA.typed_ddl).parquet(f"{folder}/pairs")
