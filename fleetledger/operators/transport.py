"""Min-cost flow solver for moving goods from surplus to deficit locations with the minimum total distance."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fleetledger.functions.geo import EARTH_RADIUS_KM

# Costs are rounded to whole millimetres so that path sums are exact and ties are preserved.
_MILLIMETRES_PER_KM = 1e6


def solve_min_cost_transfers(places: DataFrame) -> DataFrame:
    """Solve one transportation problem per value of the string column ``problem``, exactly and in parallel.

    ``places`` has one row per problem and ``place``, with its ``latitude``, ``longitude`` and ``surplus``, which is
    negative for a deficit and sums to 0. Returns ``source``, ``target``, ``quantity`` and ``distance_km`` per transfer.
    Each problem is solved in a single task, so its places should be a small dimension such as rental locations.
    """
    schema = "problem string, source bigint, target bigint, quantity bigint, distance_km double"
    # The input is small but compute-intensive: an explicit partition count stops AQE from coalescing partitions.
    num_partitions = places.sparkSession.sparkContext.defaultParallelism
    return (
        places.repartition(num_partitions, "problem")
        .groupBy("problem")
        .applyInPandas(_solve, schema)
    )


def _solve(places: pd.DataFrame) -> pd.DataFrame:
    places = places.sort_values("place")
    sources = places[places["surplus"] > 0]
    targets = places[places["surplus"] < 0]
    distances = _haversine_matrix_km(sources, targets)
    supply = sources["surplus"].to_numpy(copy=True)
    demand = -targets["surplus"].to_numpy()
    flow = _successive_shortest_paths(
        supply, demand, np.rint(distances * _MILLIMETRES_PER_KM)
    )
    used_edges = np.nonzero(flow)
    return pd.DataFrame(
        {
            "problem": places["problem"].iloc[0],
            "source": sources["place"].to_numpy()[used_edges[0]],
            "target": targets["place"].to_numpy()[used_edges[1]],
            "quantity": flow[used_edges],
            "distance_km": distances[used_edges],
        }
    )


def _haversine_matrix_km(sources: pd.DataFrame, targets: pd.DataFrame) -> np.ndarray:
    """Return the source-by-target matrix of haversine distances in kilometres."""
    from_latitude, from_longitude = np.radians(
        sources[["latitude", "longitude"]].to_numpy()
    ).T[:, :, None]
    to_latitude, to_longitude = np.radians(
        targets[["latitude", "longitude"]].to_numpy()
    ).T
    lat_term = np.sin((to_latitude - from_latitude) / 2)
    lon_term = np.sin((to_longitude - from_longitude) / 2)
    haversine = lat_term**2 + np.cos(from_latitude) * np.cos(to_latitude) * lon_term**2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def _successive_shortest_paths(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Route each source's supply along the cheapest augmenting paths, which may reroute earlier flow."""
    flow = np.zeros(cost.shape, dtype=np.int64)
    for origin in range(len(supply)):
        while supply[origin] and demand.any():
            sources, targets = _find_augmenting_path(origin, demand > 0, cost, flow)
            reverse_edges = (sources[1:], targets[:-1])
            quantity = min(supply[origin], demand[targets[-1]], *flow[reverse_edges])
            flow[sources, targets] += quantity
            flow[reverse_edges] -= quantity
            supply[origin] -= quantity
            demand[targets[-1]] -= quantity
    return flow


def _find_augmenting_path(
    origin: int, has_demand: np.ndarray, cost: np.ndarray, flow: np.ndarray
) -> tuple[list, list]:
    """Run Bellman-Ford on the residual graph from ``origin`` to the nearest target with unmet demand."""
    reverse_cost = np.where(flow > 0, -cost, np.inf).T
    source_dist = np.full(cost.shape[0], np.inf)
    target_dist = np.full(cost.shape[1], np.inf)
    source_pred = np.zeros(cost.shape[0], dtype=int)
    target_pred = np.zeros(cost.shape[1], dtype=int)
    source_dist[origin] = 0
    frontier = np.array([origin])
    while len(frontier):
        frontier = _relax(frontier, source_dist, cost, target_dist, target_pred)
        frontier = _relax(frontier, target_dist, reverse_cost, source_dist, source_pred)

    targets = [np.where(has_demand, target_dist, np.inf).argmin()]
    sources = [target_pred[targets[0]]]
    while sources[0] != origin:
        targets.insert(0, source_pred[sources[0]])
        sources.insert(0, target_pred[targets[0]])
    return sources, targets


def _relax(
    tails: np.ndarray,
    tail_dist: np.ndarray,
    cost: np.ndarray,
    head_dist: np.ndarray,
    predecessors: np.ndarray,
) -> np.ndarray:
    """Relax edges out of ``tails``, updating ``head_dist`` and ``predecessors`` in place; return the updated heads."""
    if not len(tails):
        return tails
    candidate_dist = tail_dist[tails, None] + cost[tails]
    min_dist = candidate_dist.min(axis=0)
    heads = np.flatnonzero(min_dist < head_dist)
    head_dist[heads] = min_dist[heads]
    predecessors[heads] = tails[candidate_dist[:, heads].argmin(axis=0)]
    return heads
