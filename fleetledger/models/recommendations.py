"""Pickup location recommendations using item-based collaborative filtering.

A candidate's score is its affinity to each rental's pickup location, summed over the user's rentals. Every location
is scored for every user. Ties go to the location with more users, then to the lower id.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions import all_not_null
from fleetledger.functions.times import time_literal
from fleetledger.operators.cooccurrence import compute_cooccurrence
from fleetledger.operators.ranking import top_per_group
from fleetledger.sources.scratch import materialize

# Maximum number of cells in a broadcast block of the affinity matrix (8 MB) and in a task's user-location matrix.
BLOCK_CELLS = 1 << 20

# Round scores to this many decimals so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 9


def recommend_locations(
    rentals: DataFrame, cutoff: str, k: int = 3, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return the top ``k`` unvisited locations, ranked by ``place``, for each user with rentals before ``cutoff``.

    Candidates are scored in blocks and the per-block results are merged. By default, up to about a thousand
    locations fit in a single block.
    """
    visits = materialize(
        rentals.where(
            all_not_null("user_id", "pickup_location")
            & (F.col("rental_start_time") < time_literal(cutoff))
        )
        .groupBy("user_id", F.col("pickup_location").alias("location_id"))
        .agg(F.count("*").alias("rentals"))
    )
    by_popularity = (
        visits.groupBy("location_id").count().orderBy(F.desc("count"), "location_id")
    )
    location_ids = pd.Index(by_popularity.toArrow()["location_id"].to_numpy())
    affinities = materialize(_compute_item_affinities(visits))
    histories = visits.groupBy("user_id").agg(
        F.collect_list(F.struct("location_id", "rentals")).alias("history")
    )

    width = max(block_cells // max(len(location_ids), 1), 1)
    offsets = range(0, max(len(location_ids), 1), width)
    blocks = (
        _top_k_in_block(histories, affinities, location_ids, offset, width, k)
        for offset in offsets
    )
    top_k = top_per_group(
        reduce(DataFrame.union, blocks), k, ["user_id"], [F.desc("score"), "rank"]
    )
    return top_k.select("user_id", "place", "location_id")


def _compute_item_affinities(visits: DataFrame) -> DataFrame:
    """Compute the weighted co-occurrence of each pair of distinct locations, normalised to sum to 1 per ``item_a``.

    Each user's weights are L2-normalised, so a corporate account that rents everywhere does not make all locations
    look related.
    """
    weighted = visits.withColumn(
        "say", 1 / F.sqrt(F.count("*").over(Window.partitionBy("user_id")))
    )
    pairs = compute_cooccurrence(
        weighted, "user_id", "location_id", F.col("say")
    ).where("item_a != item_b")
    affinity = F.col("product") / F.sum("product").over(Window.partitionBy("item_a"))
    return pairs.select("item_a", "item_b", affinity.alias("affinity"))


def _top_k_in_block(
    histories: DataFrame,
    affinities: DataFrame,
    location_ids: pd.Index,
    offset: int,
    width: int,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` of the ``width`` locations from ``offset``, with score and popularity ``rank``."""
    candidates = location_ids[offset : offset + width]
    cells = affinities.where(F.col("item_b").isin(candidates.tolist())).toArrow()
    block = np.zeros((len(location_ids), len(candidates)))
    src = location_ids.get_indexer(cells["item_a"].to_numpy())
    dst = candidates.get_indexer(cells["item_b"].to_numpy())
    block[src, dst] = cells["affinity"].to_numpy()
    broadcast_block = histories.sparkSession.sparkContext.broadcast(block)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users in (
            batch.slice(start, width)
            for batch in batches
            for start in range(0, len(batch), width)
        ):
            rows, (ids, rentals) = (
                np.arange(len(users)),
                users["history"].flatten().flatten(),
            )
            counts = np.zeros((len(users), len(location_ids)))
            counts[
                rows.repeat(users["history"].value_lengths()),
                location_ids.get_indexer(ids.to_numpy()),
            ] = rentals
            scores = (counts @ broadcast_block.value).round(_SCORE_DECIMALS)
            scores[counts[:, offset : offset + width] > 0] = -np.inf
            for _ in range(k):
                best = scores.argmax(axis=1)
                recs = {
                    "location_id": candidates.to_numpy()[best],
                    "rank": offset + best,
                    "score": scores[rows, best],
                }
                yield pa.record_batch({"user_id": users["user_id"], **recs}).filter(
                    np.isfinite(recs["score"])
                )
                scores[rows, best] = -np.inf

    return histories.mapInArrow(
        score_batches, "user_id bigint, location_id bigint, rank bigint, score double"
    )
