"""Model tests covering held-out accuracy, data leakage and small or empty inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.support import (
    SETTINGS,
    assert_same_rows,
    make_date_cell,
    make_clean_lines,
    rows,
    sheet,
    table,
)
from tillbook.models.categories import predict_category
from tillbook.models.demand import forecast_category_units, price_elasticity
from tillbook.models.recommendations import recommend_products, suggest_by_group
from tillbook.models.retention import predict_repeat_purchase
from tillbook.models.segments import customer_segments, spending_profiles
from tillbook.operators.filters import filter_dated_lines, filter_known_customers
from tillbook.queries import models
from tillbook.queries.common import main_store_lines

NOVEMBER = date(2024, 11, 1)
YEAR_END = date(2024, 12, 31)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def make_customer_line(customer, **overrides):
    return {"customerName": None, "customerMobile": str(customer), **overrides}


class TestCategories:
    def test_held_out_accuracy_meets_threshold(self, spark, data_dir):
        result_pdf = models.predict_category(spark, data_dir).toPandas()
        held_out_pdf = result_pdf[result_pdf.split == "test"]
        assert result_pdf.predicted_category.notna().all()
        assert (
            held_out_pdf.predicted_category == held_out_pdf.known_category
        ).mean() >= 0.8

    def test_only_training_labels_are_learned(self, spark):
        raw_df = sheet(
            spark,
            [
                {"row_id": 1, "name": "Red tote", "category": "bag"},
                {"row_id": 2, "name": "Red tote", "category": "teddy"},
                {"row_id": 3, "name": "Mild serum"},
                {"row_id": 5, "name": "Blue tote", "category": "jewel"},
                {
                    "row_id": 6,
                    "name": "Blue tote",
                    "category": "jewel",
                    "brand": "Knot",
                },
                {"row_id": 10, "name": "Rich serum", "category": "misc"},
                {"row_id": 11, "name": ""},
            ],
        )
        assert sorted(rows(predict_category(raw_df, SETTINGS))) == [
            ("Aura", "Blue tote", "Jewellery", "test", "Bags"),
            ("Aura", "Mild serum", "Skincare", "train", "Skincare"),
            ("Aura", "Red tote", "Bags", "train", "Bags"),
            ("Aura", "Rich serum", None, "unlabelled", "Skincare"),
            ("Knot", "Blue tote", "Jewellery", "test", "Bags"),
        ]

    @pytest.mark.parametrize("row_id, prediction", [(5, None), (1, "Skincare")])
    def test_handles_single_product(self, spark, row_id, prediction):
        result_df = predict_category(
            sheet(spark, [{"row_id": row_id, "name": "?"}]), SETTINGS
        )
        assert rows(result_df, "predicted_category") == [(prediction,)]


class TestDemand:
    def test_forecast_outperforms_mean_baseline(self, spark, data_dir):
        result_pdf = models.forecast_category_units(spark, data_dir).toPandas()
        assert len(result_pdf) == 11 * 28
        error = (result_pdf.forecast_units - result_pdf.actual_units).abs().sum()
        assert (
            error
            <= 0.85 * (result_pdf.baseline_units - result_pdf.actual_units).abs().sum()
        )

    def test_forecast_learns_weekly_seasonality_from_training_window_only(self, spark):
        saturdays = [date(2024, 1, 6) + timedelta(weeks=week) for week in range(4)]
        sales = [
            {"date": make_date_cell(f"{day} 12:00"), "quantity": "7"}
            for day in saturdays
        ]
        sales += [
            {"date": make_date_cell("2024-02-03 12:00"), "quantity": "90"},
            {"date": make_date_cell("2023-12-31 12:00"), "quantity": "90"},
            {
                "date": make_date_cell("2024-01-02 12:00"),
                "quantity": "-28",
                "category": "bag",
            },
            {"date": make_date_cell("2024-02-03 12:00"), "category": "teddy"},
        ]
        training_window = (date(2024, 1, 1), date(2024, 1, 28))
        result_df = forecast_category_units(
            make_clean_lines(spark, sales), *training_window, horizon=7
        )

        forecast_days = [date(2024, 1, 29) + timedelta(days=n) for n in range(7)]
        expected_peaks = {date(2024, 2, 3): (90, 1, pytest.approx(7))}
        assert sorted(rows(result_df)) == [
            *[("Bags", day, 0, -1, 0) for day in forecast_days],
            *[
                ("Skincare", day, *expected_peaks.get(day, (0, 1, 0)))
                for day in forecast_days
            ],
        ]

    def test_elasticity_uses_only_within_product_variation(self, spark):
        sales = [
            {
                "name": name,
                "saleUnitPrice": str(price * scale),
                "quantity": str(16 / price**2),
            }
            for name, scale in (("Serum", 1), ("Mask", 500))
            for price in (1, 2, 4)
        ]
        sales += [
            {"category": "bag", "quantity": quantity} for quantity in ("1", "2", "-1")
        ]
        assert sorted(rows(price_elasticity(make_clean_lines(spark, sales)))) == [
            ("Bags", 2, 1, None),
            ("Skincare", 6, 2, pytest.approx(-2)),
        ]


class TestSegments:
    def test_clusters_are_compact_and_converged(self, spark, data_dir):
        profiles_pdf = spending_profiles(
            main_store_lines(spark, data_dir), SETTINGS
        ).toPandas()
        result_pdf = models.customer_segments(spark, data_dir).toPandas()
        result_pdf = result_pdf.merge(
            profiles_pdf, on="customer_display", validate="1:1"
        )
        points = np.stack(result_pdf.profile)
        labels = result_pdf.segment.to_numpy() - 1
        centroids = np.stack([points[labels == n].mean(axis=0) for n in range(6)])
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

        assert len(result_pdf) == len(profiles_pdf)
        assert np.allclose(
            result_pdf.distance, squared_distances[np.arange(len(points)), labels]
        )
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            result_pdf.distance.sum()
            <= 0.7 * ((points - points.mean(axis=0)) ** 2).sum()
        )

    def test_fewer_profiles_than_segments(self, spark):
        sales = [
            make_customer_line(1),
            make_customer_line(2, totalAmount="7"),
            make_customer_line(3, category="bag"),
            make_customer_line(4, totalAmount="-5"),
        ]
        result = sorted(
            rows(customer_segments(make_clean_lines(spark, sales), SETTINGS))
        )
        assert [(row[0], row[3]) for row in result] == [("1", 0), ("2", 0), ("3", 0)]
        assert result[0][2] == result[1][2] != result[2][2]
        assert rows(customer_segments(make_clean_lines(spark, []), SETTINGS)) == []


class TestRetention:
    def test_held_out_auc_and_calibration_meet_thresholds(self, spark, data_dir):
        result_pdf = (
            models.predict_repeat_purchase(spark, data_dir)
            .where("split = 'test'")
            .toPandas()
        )
        positives = result_pdf.returned.sum()
        negatives = (~result_pdf.returned).sum()
        rank_sum = result_pdf.probability.rank()[result_pdf.returned].sum()
        assert (rank_sum - positives * (positives + 1) / 2) / (
            positives * negatives
        ) >= 0.78
        assert result_pdf.probability.mean() == pytest.approx(
            result_pdf.returned.mean(), abs=0.05
        )

    def test_held_out_labels_do_not_leak_into_predictions(self, spark):
        history = [
            make_customer_line(n, date=f"2024-{n % 10 + 1:02d}-15")
            for n in range(1, 31)
        ]
        train_repurchases = [
            make_customer_line(n, date="2024-11-01") for n in (7, 8, 9, 18, 19)
        ]
        held_out_repurchases = [
            make_customer_line(n, date="2024-12-31") for n in (5, 10, 15)
        ]
        without_held_out_df, with_held_out_df = (
            predict_repeat_purchase(
                make_clean_lines(spark, history + repurchases), NOVEMBER, YEAR_END
            )
            for repurchases in (
                train_repurchases,
                train_repurchases + held_out_repurchases,
            )
        )
        assert_same_rows(
            rows(without_held_out_df.drop("returned")),
            rows(with_held_out_df.drop("returned")),
        )

    def test_single_class_falls_back_to_base_rate(self, spark):
        sales = [
            make_customer_line(1),
            make_customer_line(1, date="2025-01-01"),
            make_customer_line(2, date="2024-11-01"),
            make_customer_line(3, date=None),
        ]
        result_df = predict_repeat_purchase(
            make_clean_lines(spark, sales), NOVEMBER, YEAR_END
        )
        assert rows(result_df) == [("1", "train", False, pytest.approx(1 / 3))]


class TestRecommendations:
    def test_hit_rate_outperforms_popularity_baseline(self, spark, data_dir):
        customer_lines_df = filter_known_customers(
            filter_dated_lines(main_store_lines(spark, data_dir))
        )
        history = defaultdict(set)
        held_out = defaultdict(set)
        recommended = defaultdict(set)
        for customer, timestamp, *product in rows(
            customer_lines_df, "customer_display", "date", "brand", "name"
        ):
            (history if timestamp.date() < NOVEMBER else held_out)[customer].add(
                tuple(product)
            )
        for customer, _, *product in rows(models.recommend_products(spark, data_dir)):
            recommended[customer].add(tuple(product))
        buyer_counts = Counter(
            product for products in history.values() for product in products
        )
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )

        hits = baseline_hits = 0
        for customer, products in history.items():
            assert len(recommended[customer] - products) == 5
            baseline = islice(
                (product for product in best_sellers if product not in products), 5
            )
            hits += not held_out[customer].isdisjoint(recommended[customer])
            baseline_hits += not held_out[customer].isdisjoint(baseline)
        assert hits > 1.1 * baseline_hits

    def test_long_tail_buyers_get_recommendations_from_their_niche(self, spark):
        rng = random.Random(11)
        sales = [
            make_customer_line(n, name=f"Hit {p}")
            for n in range(300)
            for p in rng.sample(range(600), 60)
        ]
        for niche in ("Yarn", "Tea"):
            for n in range(16):
                sales += [
                    make_customer_line(f"{niche}{n}", name=f"{niche} {p}")
                    for p in rng.sample(range(14), 7)
                ]

        recommendations_df = recommend_products(
            make_clean_lines(spark, sales), NOVEMBER
        )
        niche_rows = rows(
            recommendations_df.where("customer_display > 'A'"),
            "customer_display",
            "name",
        )
        assert len(niche_rows) == 2 * 16 * 5
        assert all(
            customer.startswith(name.split()[0]) for customer, name in niche_rows
        )

    def test_returns_fewer_than_five_only_when_candidates_are_exhausted(self, spark):
        catalogue = {f"P{n:02d}" for n in range(16)}
        baskets = {
            "all": catalogue,
            "most": catalogue - {"P01", "P09", "P15"},
            "half": {
                name for name in catalogue if name < "P06" or name in ("P07", "P10")
            },
            "one": {"P00"},
        }
        sales = [
            make_customer_line(customer, name=name)
            for customer, names in baskets.items()
            for name in names
        ]
        sales += [
            make_customer_line("one", name="Future", date="2024-11-01"),
            make_customer_line("new", date="2024-11-01"),
        ]

        result = rows(recommend_products(make_clean_lines(spark, sales), NOVEMBER))

        assert {customer for customer, *_ in result} == {"most", "half", "one"}
        for customer, purchased in baskets.items():
            recommended = sorted(
                (row[1], row[3]) for row in result if row[0] == customer
            )
            expected_count = min(5, len(catalogue - purchased))
            assert [position for position, _ in recommended] == list(
                range(1, expected_count + 1)
            )
            assert (
                len({name for _, name in recommended} & (catalogue - purchased))
                == expected_count
            )

    def test_returns_no_recommendations_without_history(self, spark):
        assert (
            rows(
                recommend_products(
                    make_clean_lines(spark, [make_customer_line(1, date="2024-12-01")]),
                    NOVEMBER,
                )
            )
            == []
        )

    @pytest.mark.usefixtures("many_partitions", "hot_keys")
    def test_recommendations_match_brute_force_ranking(self, spark):
        rng = random.Random(10)
        catalogue = [f"P{n:02d}" for n in range(40)]
        sizes = [40, 37, 30, *[rng.randint(1, 8) for _ in range(60)], 2]
        history = {
            str(n): set(rng.sample(catalogue, size)) for n, size in enumerate(sizes)
        }
        group_ids = {**{customer: rng.randrange(3) for customer in history}, "63": 7}
        purchases = [
            (customer, "Aura", name)
            for customer in history
            for name in history[customer]
        ]
        buyer_counts = Counter(name for *_, name in purchases)
        group_buyer_counts = Counter(
            (group_ids[customer], name) for customer, _, name in purchases
        )

        def get_expected_rows(customer):
            candidates = set(catalogue) - history[customer]
            ranked = sorted(
                (
                    -group_buyer_counts[group_ids[customer], name],
                    -buyer_counts[name],
                    name,
                )
                for name in candidates
            )
            return [
                (customer, n, "Aura", name)
                for n, (*_, name) in enumerate(ranked[:5], start=1)
            ]

        groups = [
            (customer, group_ids[customer], len(history[customer]))
            for customer in history
        ]
        result_df = suggest_by_group(
            table(
                spark, "customer_display string, brand string, name string", purchases
            ),
            table(spark, "customer_display string, taste long, products long", groups),
            count=5,
        )
        assert_same_rows(
            rows(result_df),
            [row for customer in history for row in get_expected_rows(customer)],
        )
