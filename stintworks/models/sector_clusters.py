"""K-means clustering of circuit sectors into three types by speed, speed variability and throttle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from stintworks.functions.expressions import explode_rows, named_columns
from stintworks.functions.numbers import round_float_noise
from stintworks.operators.lap_filters import IS_RACE
from stintworks.schemas import EVENT_KEY, SECTORS
from stintworks.sources.scratch import materialize, new_scratch_path

# Maps each feature to the sector metric it averages.
FEATURES = {
    "avg_speed": "speed_avg",
    "avg_speed_std_dev": "speed_std_dev",
    "avg_throttle": "throttle_avg",
}

NUM_CLUSTERS = 3
MAX_PASSES = 1000

# Squared distances below this threshold are treated as floating-point noise.
_SQUARED_DISTANCE_EPSILON = 1e-18

Point = list[float]


def sector_features(laps: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per race and sector, dropping rows with any missing feature."""
    avg_exprs = {
        f"{name}_{n}": f"avg(sector{n}_{metric})"
        for n in SECTORS
        for name, metric in FEATURES.items()
    }
    return (
        laps.filter(IS_RACE)
        .groupBy(*EVENT_KEY)
        .agg(*named_columns(**avg_exprs))
        .select(
            *EVENT_KEY,
            explode_rows(
                {"sector": f"{n}L", **{name: f"{name}_{n}" for name in FEATURES}}
                for n in SECTORS
            ),
        )
        .dropna(subset=list(FEATURES))
    )


def sector_clusters(laps: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return ``sector_features`` with a ``sector_cluster`` label from 1 (slowest) to 3.

    Lloyd's algorithm is initialised from the speed terciles rather than random points, so the result is
    deterministic and fits at least as well as the terciles. Each iteration is one aggregation that returns a row
    per cluster. It converges once the fraction of sectors closer to another centroid than to their own is at most
    ``tolerance``, and raises ``ArithmeticError`` if that does not happen within ``MAX_PASSES`` iterations.
    """
    sectors = materialize(
        sector_features(laps), new_scratch_path(laps.sparkSession, "sector-features")
    )
    stats = sectors.agg(
        *named_columns(
            sectors="count(*)",
            cuts="percentile_approx(avg_speed, array(1 / 3, 2 / 3))",
            **{name: round_float_noise(f"stddev_pop({name})") for name in FEATURES},
        )
    ).first()
    if not stats.sectors:
        return sectors.select("*", *named_columns(sector_cluster="1L"))

    # Zero-variance features are scaled by 0, which excludes them from the distance.
    scaled_features = ", ".join(
        f"{name} * {1 / stats[name] if stats[name] else 0:.17e}" for name in FEATURES
    )
    points = sectors.select("*", *named_columns(point=f"array({scaled_features})"))
    assignment = "1L + " + " + ".join(
        f"int(avg_speed > {threshold:.17e})" for threshold in stats.cuts
    )
    clusters = _summarize_clusters(points, assignment, previous=assignment)
    for _ in range(MAX_PASSES):
        centroids = _reseed_empty_clusters(
            points, [cluster.centre for cluster in clusters]
        )
        new_assignment = f"array_position({_squared_distances_expr(centroids)}, array_min({_squared_distances_expr(centroids)}))"
        new_clusters = _summarize_clusters(points, new_assignment, previous=assignment)
        reassigned_count = sum(cluster.moved for cluster in new_clusters)
        if (
            len(centroids) == len(clusters)
            and reassigned_count <= tolerance * stats.sectors
        ):
            break
        assignment, clusters = new_assignment, new_clusters
    else:
        raise ArithmeticError(f"The clusters did not settle in {MAX_PASSES} passes")
    ids_by_speed = ", ".join(f"{cluster.number}L" for cluster in clusters)
    return points.select(
        *sectors.columns,
        *named_columns(
            sector_cluster=f"array_position(array({ids_by_speed}), {assignment})"
        ),
    )


def _summarize_clusters(points: DataFrame, assignment: str, previous: str) -> list[Row]:
    """Collect each cluster's ``number``, ``centre`` and count of points that ``moved`` into it, slowest first."""
    avg_exprs = ", ".join(f"avg(point[{axis}])" for axis in range(len(FEATURES)))
    clusters = (
        points.selectExpr("point", f"{assignment} AS number", f"{previous} AS previous")
        .groupBy("number")
        .agg(
            *named_columns(
                centre=f"array({avg_exprs})", moved="count_if(number != previous)"
            )
        )
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.centre)


def _reseed_empty_clusters(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Reseed each empty cluster at the point farthest from all centroids, unless every point coincides with one."""
    while len(centroids) < NUM_CLUSTERS:
        farthest_agg = named_columns(
            farthest=f"max(struct(array_min({_squared_distances_expr(centroids)}), point))"
        )
        squared_distance, point = points.agg(*farthest_agg).first().farthest
        if squared_distance < _SQUARED_DISTANCE_EPSILON:
            break
        centroids = sorted([*centroids, point])
    return centroids


def _squared_distances_expr(centroids: list[Point]) -> str:
    """Build a SQL expression for the array of squared distances from ``point`` to each centroid."""
    centroid_literals = ", ".join(
        "array(" + ", ".join(f"{value:.17e}" for value in centroid) + ")"
        for centroid in centroids
    )
    sum_of_squares = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(FEATURES))
    )
    return f"transform(array({centroid_literals}), centre -> {sum_of_squares})"
