"""For every vehicle, the vehicles with the most similar driving habits.

A vehicle's six monthly habits, each in units of its spread over the fleet, make it a point. Comparing all
points with each other takes the square of the fleet, so random planes cut space into cells of about
``CELL_POINTS`` points, and only points of one cell are compared. Near points can lie on both sides of a plane;
they then meet in another of ``CUTS`` independent ways to cut space. A fleet that fits into one cell is compared
in full.

Vehicles with equal habits share one point, so that no number of parked vehicles makes a cell large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import shared_scratch

HABIT_COLUMNS = [
    "acceleration_events",
    "lane_departure_events",
    "night_drive_ratio",
    "avg_drive_duration_minutes",
    "avg_speed",
    "avg_distance",
]
CELL_POINTS = 1000
CUTS = 12
SAMPLE_POINTS = 1 << 18
"""Points that the planes are chosen from, at most (about 13 MB)."""
CELL_SAMPLES = 32
"""Points of that sample in a cell at least, which makes sure that no cell is short of neighbours."""
BLOCK = 512


class Planes:
    """Planes that halve a sample of points again and again, ``depth`` times."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        self.depth = depth
        self.normals = np.random.default_rng(seed).normal(size=((1 << depth) - 1, sample.shape[1]))
        self.offsets = np.zeros(len(self.normals))
        parts = [sample]
        for plane in range(len(self.normals)):
            along = parts[plane] @ self.normals[plane]
            self.offsets[plane] = np.median(along)
            above = along > self.offsets[plane]
            parts += [parts[plane][~above], parts[plane][above]]
            parts[plane] = sample[:0]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's cell."""
        plane = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            above = np.einsum("ij,ij->i", points, self.normals[plane]) > self.offsets[plane]
            plane = 2 * plane + 1 + above
        return plane


def _standardised(habits: DataFrame) -> DataFrame:
    """``vehicle_id`` and ``point``, its habits less their mean over the fleet and divided by their spread."""
    rows = habits.where("vehicle_id is not null").select("vehicle_id", *(F.col(c).cast("double") for c in HABIT_COLUMNS))
    measures = [f(c) for c in HABIT_COLUMNS for f in (F.mean, F.stddev_pop, lambda c: F.min(c) < F.max(c))]
    found = rows.agg(*(m.alias(str(k)) for k, m in enumerate(measures))).first()
    scaled = [
        (F.col(c) - mean) / spread if varies else F.lit(0.0)
        for c, mean, spread, varies in zip(HABIT_COLUMNS, found[::3], found[1::3], found[2::3])
    ]
    return rows.select("vehicle_id", F.array(*scaled).alias("point"))


def _cell_rows(cuts: list[Planes]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                points = np.stack(rows["point"])
                for cut, planes in enumerate(cuts):
                    yield rows.assign(cut=cut, cell=planes.cells(points))

    return run


def _nearest_in_cell(many: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        names, points = rows["name"].to_numpy(), np.stack(rows["point"])
        near = min(many, len(names) - 1)
        pairs = []
        for first in range(0, len(names) if near else 0, BLOCK):
            own = points[first : first + BLOCK]
            distances = sum((own[:, None, k] - points[None, :, k]) ** 2 for k in range(points.shape[1]))
            distances[np.arange(len(own)), first + np.arange(len(own))] = np.inf
            best = np.argpartition(distances, near - 1, axis=1)[:, :near]
            pairs.append((np.repeat(names[first : first + BLOCK], near), names[best.ravel()]))
        columns = [np.concatenate(c) for c in zip(*pairs)] or [[], []]
        return pd.DataFrame({"name": columns[0], "other": columns[1]}, dtype=object)

    return run


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def similar_vehicles(habits: DataFrame, many: int = 5, cell_points: int = CELL_POINTS) -> DataFrame:
    """The ``many`` vehicles most like each vehicle of ``habits``, which holds one row for each: ``vehicle_id,
    rank, neighbour_id, distance``.

    Distances are exact. Which vehicles are found is exact for up to ``cell_points`` different points and nearly
    so beyond. Each vehicle has ``many`` rows, or one for every other vehicle if there are fewer; rows without
    ``vehicle_id`` are left out.
    """
    spark = habits.sparkSession
    folder = shared_scratch(spark, "similar-vehicles")
    _standardised(habits).write.parquet(f"{folder}/vehicles")
    vehicles = spark.read.parquet(f"{folder}/vehicles")

    # No more than these vehicles of a point can be among anyone's nearest.
    place = F.row_number().over(Window.partitionBy("point").orderBy("vehicle_id"))
    first = vehicles.withColumn("place", place).where(F.col("place") <= many + 1)
    points = first.groupBy("point").agg(F.array_sort(F.collect_list("vehicle_id")).alias("members"))
    points.select(F.col("members")[0].alias("name"), "point", "members").write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    total = points.count()
    cuts = [Planes(np.zeros((0, len(HABIT_COLUMNS))), 0, 0)]
    if total > cell_points:
        sample = points.select("point").orderBy(F.xxhash64("name"), "name").limit(SAMPLE_POINTS).toPandas()["point"]
        depth = int(np.log2(min(2 * total / cell_points, len(sample) / CELL_SAMPLES)))
        cuts = [Planes(np.stack(sample), max(depth, 0), seed) for seed in range(CUTS if depth > 0 else 1)]
    cells = points.select("name", "point").mapInPandas(_cell_rows(cuts), "name string, point array<double>, cut int, cell long")
    pairs = cells.groupBy("cut", "cell").applyInPandas(_nearest_in_cell(many), "name string, other string").distinct()

    others = points.select(F.col("name").alias("other"), F.col("point").alias("there"), "members")
    found = pairs.join(others, "other").join(points.select("name", "point"), "name")
    near = found.groupBy("name").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(_distance("point", "there").alias("distance"), "members"))), 1, many).alias("near")
    )
    own = F.struct(F.lit(0.0).alias("distance"), "members")
    around = F.concat(F.array(own), F.coalesce("near", F.array().cast(near.schema["near"].dataType)))
    listed = F.flatten(
        F.transform(around, lambda p: F.transform(p["members"], lambda v: F.struct(p["distance"].alias("distance"), v.alias("id"))))
    )
    nearest = points.join(near, "name", "left").select("point", F.slice(listed, 1, many + 1).alias("listed"))
    rows = vehicles.join(nearest, "point")
    chosen = F.slice(F.filter("listed", lambda v: v["id"] != F.col("vehicle_id")), 1, many)
    return rows.select("vehicle_id", F.posexplode(chosen).alias("place", "v")).select(
        "vehicle_id", (F.col("place") + 1).alias("rank"), F.col("v.id").alias("neighbour_id"), F.col("v.distance").alias("distance")
    )
