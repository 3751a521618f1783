"""Weighted k-means over any number of points.

Good centres are searched for by many independent starts over a bounded weighted
sample, one start per task; the best ones are then moved over all points until
they rest. With no more distinct points than the sample holds, it is all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct points that starts are tried on, at most.
SAMPLE_POINTS = 20_000
STARTS = 64
# Candidates for each first centre, of which the best is taken.
CANDIDATES = 4
MAX_ROUNDS = 300
AT_REST = 1e-10


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    products = points @ centres.T
    return np.maximum(np.square(points).sum(1)[:, None] - 2 * products + np.square(centres).sum(1), 0)


def _first_centres(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    nearest = np.square(points - centres[0]).sum(1)
    while len(centres) < k:
        chance = weights * nearest
        if chance.sum() <= 0:
            break
        tried = rng.choice(len(points), CANDIDATES, p=chance / chance.sum())
        left = np.minimum(nearest[:, None], _squared_distances(points, points[tried]))
        best = int((weights @ left).argmin())
        centres.append(points[tried[best]])
        nearest = left[:, best]
    return np.array(centres)


def settle(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Move ``centres`` to the means of their points until they rest; their cost too."""
    for _ in range(MAX_ROUNDS):
        apart = _squared_distances(points, centres)
        own = apart.argmin(1)
        held = np.bincount(own, weights, len(centres))
        member = (own[:, None] == np.arange(len(centres))) * weights[:, None]
        moved = member.T @ points / np.maximum(held, 1e-300)[:, None]
        # A centre without points starts anew where most is to be gained.
        for empty in np.flatnonzero(held == 0):
            far = int((weights * apart.min(1)).argmax())
            moved[empty] = points[far]
            apart[far] = 0
        shift = np.abs(moved - centres).max()
        centres = moved
        if shift <= AT_REST:
            break
    return float(weights @ _squared_distances(points, centres).min(1)), centres


def _sample(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``SAMPLE_POINTS`` distinct points, and weights that stand for all.

    Points with the highest weight per random number are kept; each then counts at
    least as much as the first one left out, which keeps weighted sums unbiased.
    """
    distinct = points.groupBy("point").agg(F.sum("weight").cast("double").alias("weight"))
    chance = (F.pmod(F.xxhash64("point"), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    kept = distinct.withColumn("rank", F.col("weight") / chance).orderBy(F.desc("rank")).limit(SAMPLE_POINTS + 1).toPandas()
    least = kept["rank"].iloc[-1] if len(kept) > SAMPLE_POINTS else 0.0
    kept = kept.iloc[:SAMPLE_POINTS]
    return np.array(kept["point"].tolist(), float), np.maximum(kept["weight"].to_numpy(float), least)


def k_means(points: DataFrame, k: int) -> np.ndarray:
    """At most ``k`` centres of ``points`` (``point``: array of doubles, ``weight`` above 0),
    each the weighted mean of the points nearest to it."""
    spark = points.sparkSession
    sample = _sample(points)
    if not len(sample[0]):
        return np.zeros((0, 0))
    shared = spark.sparkContext.broadcast(sample)

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for seed in batch["id"]:
                cost, centres = settle(*shared.value, _first_centres(*shared.value, k, np.random.default_rng(int(seed))))
                found.append((seed, cost, centres.ravel().tolist()))
            yield pd.DataFrame(found, columns=["seed", "cost", "centres"])

    tried = spark.range(STARTS, numPartitions=min(STARTS, 4 * spark.sparkContext.defaultParallelism))
    best = tried.mapInPandas(start, "seed long, cost double, centres array<double>").orderBy("cost", "seed").first()
    size = sample[0].shape[1]
    centres = np.array(best["centres"]).reshape(-1, size)
    for _ in range(MAX_ROUNDS):
        moved = _means(points, centres)
        shift = np.abs(moved - centres).max()
        centres = moved
        if shift <= AT_REST:
            break
    return centres


def _means(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The weighted mean of the points nearest to each centre."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(centres), centres.shape[1] + 1))
        for batch in batches:
            at, weights = np.array(batch["point"].tolist(), float), batch["weight"].to_numpy(float)
            own = _squared_distances(at, centres).argmin(1)
            np.add.at(sums, own, np.column_stack([weights, at * weights[:, None]]))
        yield pd.DataFrame({"centre": np.arange(len(centres)), "sums": sums.tolist()})

    parts = points.select("point", "weight").mapInPandas(add, "centre int, sums array<double>")
    columns = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(centres.shape[1] + 1)]
    moved = centres.copy()
    for centre, weight, *sums in parts.groupBy("centre").agg(*columns).collect():
        if weight > 0:
            moved[centre] = np.array(sums) / weight
    return moved


def nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """``points`` with the number of the nearest centre, ``centre``, and its ``distance``."""
    apart = F.array(*[F.sqrt(F.aggregate(F.zip_with("point", F.array(*[F.lit(float(x)) for x in c]), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)) for c in centres])
    return points.withColumn("_apart", apart).withColumn("distance", F.array_min("_apart")).withColumn("centre", F.array_position("_apart", F.col("distance")).cast("int") - 1).drop("_apart")
