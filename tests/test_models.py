"""Tests that models beat simple baselines on holdout data, avoid leakage past the cutoff, and handle edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetledger.models import (
    churn,
    forecast,
    fraud,
    pricing,
    queries,
    recommendations,
    segments,
)
from fleetledger.sources.tables import read_rentals, read_table
from tests.helpers import assert_rows_equal, frame, rental, collect_sorted_rows, run_sql


def load_rentals(data_dir: str, *required_columns: str) -> pd.DataFrame:
    rentals = pd.read_parquet(f"{data_dir}/rental_transactions.parquet").dropna(
        subset=list(required_columns)
    )
    duration = rentals["rental_end_time"].dt.floor("s") - rentals[
        "rental_start_time"
    ].dt.floor("s")
    return rentals.assign(
        hours=duration.dt.total_seconds() / 3600,
        day=rentals["rental_start_time"].dt.normalize(),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fleet_rebalancing_plan,
        queries.rental_amount_model,
        queries.location_demand_forecast,
        queries.user_churn_model,
        queries.user_spend_segments,
        queries.location_recommendations,
        queries.suspicious_rental_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


class TestAmountModel:
    @pytest.mark.parametrize("tables", ["sample", "awkward"])
    def test_predicts_amount_for_every_holdout_rental(self, spark, folders, tables):
        valid_rentals = load_rentals(folders[tables]).query(
            "total_amount > 0 and hours > 0"
        )
        predictions = queries.rental_amount_model(spark, folders[tables]).toPandas()
        assert sorted(predictions["duration_hours"]) == sorted(
            valid_rentals.query("day >= '2025-07-01'")["hours"]
        )
        assert np.isfinite(predictions["predicted_amount"]).all()

    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
    def test_beats_flat_hourly_rate_baseline(self, spark, data_root, scale):
        history = load_rentals(data_root / scale).query(
            "total_amount > 0 and hours > 0 and day < '2025-07-01'"
        )
        predictions = queries.rental_amount_model(
            spark, str(data_root / scale)
        ).toPandas()
        baseline = (
            predictions["duration_hours"]
            * (history["total_amount"] / history["hours"]).median()
        )
        actual = predictions["total_amount"]
        error, baseline_error = (
            (estimate / actual - 1).abs().median()
            for estimate in (predictions["predicted_amount"], baseline)
        )
        assert error <= 0.4 * baseline_error

    def test_holdout_amounts_do_not_leak_into_predictions(self, spark, folders):
        rentals = read_rentals(spark, folders["awkward"])
        vehicles = read_table(spark, folders["awkward"], "vehicles")
        factor = F.when(F.col("rental_start_time") >= "2025-07-01", 50).otherwise(1)
        original, inflated = (
            pricing.predict_amounts(df, vehicles, "2025-07-01").drop("total_amount")
            for df in (
                rentals,
                rentals.withColumn("total_amount", F.col("total_amount") * factor),
            )
        )
        assert_rows_equal(inflated, original)

    @pytest.mark.parametrize(("history", "estimate"), [(0, 0.0), (1, 10.0), (3, 10.0)])
    def test_handles_little_or_no_training_data(self, spark, history, estimate):
        holdout_rental = rental(
            rental_start_time="2026-01-01 08:00",
            rental_end_time="2026-01-01 10:00",
            pickup_location=None,
        )
        rentals = frame(spark, [rental()] * history + [holdout_rental])
        predictions = pricing.predict_amounts(
            rentals, frame(spark, [], "vehicles"), "2025-07-01"
        )
        assert_rows_equal(predictions, [(1, 2.0, 10.0, estimate)])


class TestForecast:
    @pytest.mark.parametrize(
        ("tables", "allowed"), [("large", 0.9), ("sample", 1.0), ("awkward", 1.5)]
    )
    def test_error_is_bounded_relative_to_four_week_mean_baseline(
        self, spark, folders, tables, allowed
    ):
        rentals = load_rentals(folders[tables], "pickup_location", "rental_start_time")
        history = rentals.query("day < '2025-07-07'")
        result = queries.location_demand_forecast(spark, folders[tables]).toPandas()

        counts = rentals.groupby(["pickup_location", rentals["day"].astype(str)]).size()
        days = pd.date_range("2025-07-07", periods=14).astype(str)
        locations = set(history["pickup_location"])
        expected = [
            (int(location), day, counts.get((location, day), 0))
            for location in locations
            for day in days
        ]
        assert_rows_equal(result.iloc[:, :3].itertuples(index=False), expected)
        assert (result["forecast_pickups"] >= 0).all()

        four_week_mean = (
            history.query("day >= '2025-06-09'").groupby("pickup_location").size() / 28
        )
        baseline = result["pickup_location"].map(four_week_mean).fillna(0)
        actual = result["actual_pickups"]
        error, baseline_error = (
            ((estimate - actual) ** 2).sum()
            for estimate in (result["forecast_pickups"], baseline)
        )
        assert error <= allowed * baseline_error

    def test_holdout_rentals_do_not_leak_into_forecasts(self, spark, folders):
        rentals = read_rentals(spark, folders["awkward"])
        with_holdout, without_holdout = (
            forecast.forecast_pickups(df, "2025-07-07").drop("actual_pickups")
            for df in (rentals, rentals.where("rental_start_time < '2025-07-07'"))
        )
        assert_rows_equal(with_holdout, without_holdout)


class TestChurn:
    @pytest.mark.parametrize("tables", ["sample", "awkward"])
    def test_user_features_and_labels_match_reference_sql(self, spark, folders, tables):
        expected = run_sql(
            folders[tables],
            """
            SELECT user_id, count(*) FILTER (day < 0) AS past, -max(day) FILTER (day < 0),
                NOT bool_or(day >= 0 AND day < 90)
            FROM (SELECT user_id, rental_start_time::DATE - DATE '2025-10-01' AS day FROM rental_transactions)
            WHERE user_id IS NOT NULL GROUP BY user_id HAVING past > 0
            """,
        )
        result = queries.user_churn_model(spark, folders[tables])
        assert_rows_equal(
            result.where("churn_probability BETWEEN 0 AND 1").drop("churn_probability"),
            expected,
        )

    @pytest.mark.parametrize("tables", ["large", "sample"])
    def test_separates_churners_and_is_calibrated(self, spark, folders, tables):
        result = queries.user_churn_model(spark, folders[tables]).toPandas()
        churned = result["churned"]
        probability = result["churn_probability"]
        roc_auc = (probability.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
            ~churned
        ).sum()
        assert roc_auc >= 0.8
        assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)

    def test_holdout_rentals_do_not_leak_into_probabilities(self, spark, folders):
        rentals = read_rentals(spark, folders["sample"])
        with_holdout, without_holdout = (
            churn.predict_churn(df, "2025-10-01")
            .orderBy("user_id")
            .toPandas()["churn_probability"]
            for df in (rentals, rentals.where("rental_start_time < '2025-10-01'"))
        )
        assert np.allclose(with_holdout, without_holdout, atol=1e-6)

    def test_probability_defaults_to_half_without_training_data(self, spark):
        result = churn.predict_churn(frame(spark, [rental()]), "2024-05-03")
        assert_rows_equal(result, [(1, 1, 2, True, 0.5)])


class TestSegments:
    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
    def test_clustering_converges_with_low_inertia(self, spark, data_root, scale):
        result = queries.user_spend_segments(spark, str(data_root / scale)).toPandas()
        log_features = np.log(result[["rentals", "avg_amount", "avg_hours"]])
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = points.groupby(result["segment"]).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )

        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == result["segment"]).mean() >= 0.95
        assert (
            distances[np.arange(len(result)), result["segment"]].sum()
            <= 0.35 * (points.to_numpy() ** 2).sum()
        )

    def test_user_features_match_pandas(self, spark, folders):
        valid_rentals = load_rentals(folders["awkward"], "user_id").query(
            "total_amount > 0 and hours > 0"
        )
        expected = valid_rentals.groupby(valid_rentals["user_id"].astype(int)).agg(
            {"day": "size", "total_amount": "mean", "hours": "mean"}
        )
        assert_rows_equal(
            queries.user_spend_segments(spark, folders["awkward"]).drop("segment"),
            expected.itertuples(),
        )

    @pytest.mark.parametrize("amounts", [[10.0], [10.0] * 4, [10.0, 10.0, 90.0, 90.0]])
    def test_users_with_identical_features_share_segment(self, spark, amounts):
        rentals = frame(
            spark,
            [
                rental(user_id=user, total_amount=amount)
                for user, amount in enumerate(amounts)
            ],
        )
        assignments = set(
            collect_sorted_rows(
                segments.segment_users_by_spend(rentals).select("avg_amount", "segment")
            )
        )
        assert (
            len(assignments)
            == len({segment for _, segment in assignments})
            == len(set(amounts))
        )


class TestRecommendations:
    @pytest.mark.parametrize("tables", ["sample", "awkward"])
    def test_recommends_unvisited_locations_and_beats_popularity_baseline(
        self, spark, folders, tables
    ):
        rentals = load_rentals(
            folders[tables], "user_id", "pickup_location", "rental_start_time"
        )
        history = rentals.query("day < '2025-07-01'")
        holdout = rentals.query("day >= '2025-07-01'")
        past_locations, holdout_locations = (
            df.groupby("user_id")["pickup_location"].agg(set)
            for df in (history, holdout)
        )
        popular = list(
            (-history.groupby("pickup_location")["user_id"].nunique())
            .sort_values(kind="stable")
            .index
        )
        result = (
            queries.location_recommendations(spark, folders[tables])
            .toPandas()
            .sort_values("place")
        )
        ranks, locations = (
            result.groupby("user_id")[column].agg(list)
            for column in ("place", "location_id")
        )

        hits = baseline_hits = 0
        for user, visited in past_locations.items():
            candidates = [location for location in popular if location not in visited]
            recommended = set(locations.get(user, []))
            assert recommended <= set(candidates) and len(recommended) == min(
                3, len(candidates)
            )
            assert ranks.get(user, []) == list(range(1, len(recommended) + 1))
            hits += bool(recommended & holdout_locations.get(user, set()))
            baseline_hits += bool(
                set(candidates[:3]) & holdout_locations.get(user, set())
            )
        assert set(locations.index) <= set(past_locations.index)
        assert tables == "awkward" or hits >= 1.5 * baseline_hits

    @pytest.mark.parametrize(
        ("tables", "block_cells"), [("sample", 20_000), ("awkward", 30)]
    )
    def test_recommendations_are_independent_of_block_size(
        self, spark, folders, tables, block_cells
    ):
        rentals = read_rentals(spark, folders[tables])
        assert_rows_equal(
            recommendations.recommend_locations(
                rentals, "2024-03-01", block_cells=block_cells
            ),
            recommendations.recommend_locations(
                rentals.where("rental_start_time < '2024-03-01'"), "2024-03-01"
            ),
        )


class TestRebalancing:
    @pytest.mark.parametrize("tables", ["sample", "awkward"])
    def test_transfers_clear_every_surplus_with_minimum_distance(
        self, spark, folders, tables
    ):
        locations = pd.read_parquet(f"{folders[tables]}/locations.parquet").dropna(
            subset=["latitude", "longitude"]
        )
        latitude, longitude = np.radians(
            locations[["latitude", "longitude"]].to_numpy()
        ).T
        points = np.c_[
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
        chords = np.linalg.norm(points[:, None] - points, axis=2)
        distances = pd.DataFrame(
            2 * 6371 * np.arcsin(chords / 2),
            locations["location_id"],
            locations["location_id"],
        )

        rentals = load_rentals(folders[tables], "rental_start_time")
        rentals = rentals[
            rentals[["pickup_location", "dropoff_location"]]
            .isin(set(distances.index))
            .all(axis=1)
        ]
        plan = queries.fleet_rebalancing_plan(spark, folders[tables]).toPandas()
        assert (plan["vehicles_moved"] > 0).all()

        for month, trips in rentals.groupby(rentals["day"].dt.strftime("%Y-%m")):
            dropoffs, pickups = (
                trips[column].value_counts()
                for column in ("dropoff_location", "pickup_location")
            )
            surplus = dropoffs.sub(pickups, fill_value=0)
            transfers = plan[plan["rental_month"] == month]
            sent, received = (
                transfers.groupby(column)["vehicles_moved"].sum()
                for column in ("from_location", "to_location")
            )
            assert sent.to_dict() == surplus[surplus > 0].to_dict()
            assert received.to_dict() == (-surplus[surplus < 0]).to_dict()

            # The plan is optimal if no cyclic swap of destinations reduces total distance (no negative cycle).
            swap_distances = distances.loc[
                transfers["from_location"], transfers["to_location"]
            ].to_numpy()
            assert np.allclose(swap_distances.diagonal(), transfers["distance_km"])
            cost_deltas = swap_distances - swap_distances.diagonal()[:, None] + 1e-5
            for via in range(len(transfers)):
                cost_deltas = np.minimum(
                    cost_deltas, cost_deltas[:, [via]] + cost_deltas[via]
                )
            assert (cost_deltas.diagonal() >= 0).all()


class TestSuspiciousRentals:
    def test_injected_fraud_ranks_in_top_percentile_with_expected_signal(
        self, spark, folders
    ):
        rentals = read_rentals(spark, folders["sample"])
        users, vehicles = (
            read_table(spark, folders["sample"], table)
            for table in ("users", "vehicles")
        )
        normal_rentals = rentals.dropna().where(
            "pickup_location = dropoff_location AND year(rental_start_time) = 2025"
        )
        template = normal_rentals.orderBy("rental_id").first().asDict()
        start = template["rental_start_time"]
        year = pd.Timedelta(days=365)
        # Synthetic fraud cases: a price inflated 1000x, and an unknown user's rental that ends years before it starts.
        fraud_rows = [
            template
            | {"rental_id": -1, "total_amount": template["total_amount"] * 1000},
            template
            | {"rental_id": -2, "rental_end_time": start - 3 * year, "user_id": -7},
        ]
        scores = fraud.score_rental_anomalies(
            rentals.union(frame(spark, fraud_rows)), users, vehicles
        ).toPandas()

        scores_by_id = scores.set_index("rental_id")
        assert scores_by_id.loc[[-1, -2], "suspicion_rank"].max() <= len(scores) / 100
        assert scores_by_id.loc[-1, "main_signal"] in ("price", "spend_jump")
        assert scores_by_id.loc[-2, "main_signal"] == "duration"
        assert (
            scores_by_id.loc[[template["rental_id"]], "suspicion_rank"].min()
            > len(scores) / 100
        )

    def test_spend_baseline_uses_only_prior_days(self, spark):
        def make_rental(rental_id, day, amount, user=1):
            return rental(
                rental_id=rental_id,
                user_id=user,
                rental_start_time=f"2024-04-{day}",
                total_amount=amount,
            )

        def score_rentals(rentals):
            dimension_tables = frame(spark, [], "users"), frame(spark, [], "vehicles")
            return (
                fraud.score_rental_anomalies(frame(spark, rentals), *dimension_tables)
                .toPandas()
                .set_index("rental_id")
            )

        history = [
            *(make_rental(i, 10 + i % 5, 12.0) for i in range(50)),
            make_rental(50, 15, 9_000.0, user=2),
        ]
        before = score_rentals(history)
        after = score_rentals(
            [*history, make_rental(51, 20, 5_000.0), make_rental(52, 20, 1.0, user=2)]
        )
        assert np.allclose(
            after.loc[before.index, "usual_spend"], before["usual_spend"]
        )
        assert np.allclose(after.loc[[51, 52], "usual_spend"], [12.0, 9_000.0])
        assert before.loc[50, "usual_spend"] < 15
        assert before.loc[50, "spend_jump_surprise"] == pytest.approx(np.log(51))

    def test_every_record_has_finite_score_and_matching_rank(
        self, spark, folders, at_large_scale
    ):
        scores = queries.suspicious_rental_scores(spark, folders["awkward"]).toPandas()
        assert len(scores) == len(load_rentals(folders["awkward"]))
        assert np.allclose(
            scores["suspicion_score"],
            scores.filter(like="_surprise").sum(axis=1, skipna=False),
        )
        assert (
            scores["suspicion_rank"]
            == scores["suspicion_score"].rank(method="min", ascending=False)
        ).all()
