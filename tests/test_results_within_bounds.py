"""Tests for non-deterministic queries: estimates must stay within error bounds and models must beat a constant baseline."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from martwright.marketplace import MARKETPLACE, ORDER_ITEMS, ORDER_PAYMENTS
from martwright.queries import estimates, loading, profiles, reports
from martwright.queries.common_sql import BEFORE_GO_LIVE, first, listed, nan_to_null
from martwright.queries.inputs import GO_LIVE
from tests import brute_force
from tests.support import assert_rows_equal, read_table, run_sql


def first_per_id(data_dir: str, table: str, id_column: str) -> dict:
    return {
        row[id_column]: row
        for row in reversed(read_table(data_dir, table))
        if row[id_column] is not None
    }


def is_before_go_live(row: dict) -> bool:
    return row["export_date"] < GO_LIVE


@pytest.mark.parametrize(
    ("run", "spec", "source"),
    [
        (loading.identity_append_items, ORDER_ITEMS, "raw_order_items"),
        (loading.identity_append_payments, ORDER_PAYMENTS, nan_to_null(ORDER_PAYMENTS)),
    ],
    ids=["items", "payments"],
)
def test_identity_values_increase_across_loads(spark, data_dir, run, spec, source):
    key = spec.dedup_key or spec.schema.names
    expected_sql = f"""
        SELECT row_no, load_no, {listed(spec.schema.names)} FROM (
            SELECT *, 1 AS load_no FROM {first(source, key, BEFORE_GO_LIVE)} UNION ALL SELECT *, 2 FROM {first(source, key)})
        QUALIFY rank() OVER (PARTITION BY {listed(spec.load_key)} ORDER BY load_no) = 1"""
    result_df = run(spark, data_dir)
    assert_rows_equal(
        result_df.drop(spec.identity), run_sql(data_dir, expected_sql).fetchall()
    )
    identities, load_numbers = zip(
        *sorted(result_df.select(spec.identity, "load_no").collect())
    )
    assert identities[0] > 0 and len(set(identities)) == len(identities)
    assert list(load_numbers) == sorted(load_numbers)


def test_sample_contains_only_complete_orders(spark, data_dir):
    sampled_rows = {
        tuple(row) for row in loading.sample_whole_orders(spark, data_dir).collect()
    }
    tables = {
        spec.name: read_table(data_dir, f"raw_{spec.name}") for spec in MARKETPLACE
    }
    sampled_ids = {
        row["order_id"]
        for row in tables["orders"]
        if ("orders", row["row_no"]) in sampled_rows
    } - {None}
    order_count = len({row["order_id"] for row in tables["orders"]} - {None})
    assert abs(len(sampled_ids) - order_count / 10) <= 1.5 * math.sqrt(order_count) + 1

    expected = {
        name: [row for row in rows if row.get("order_id") in sampled_ids]
        for name, rows in tables.items()
    }
    for parent, child in [
        ("customer", "orders"),
        ("product", "order_items"),
        ("seller", "order_items"),
    ]:
        referenced_ids = {row[f"{parent}_id"] for row in expected[child]} - {None}
        expected[f"{parent}s"] = [
            row for row in tables[f"{parent}s"] if row[f"{parent}_id"] in referenced_ids
        ]
    assert sampled_rows == {
        (name, row["row_no"]) for name, rows in expected.items() for row in rows
    }


def test_city_groups_match_brute_force(spark, data_dir):
    counts, by_prefix = Counter(), defaultdict(set)
    for row in read_table(data_dir, "raw_geolocation"):
        if city := brute_force.clean_text(row["geolocation_city"]):
            counts[city] += 1
            by_prefix[row["geolocation_zip_code_prefix"]].add(city)
    pairs = {
        pair
        for prefix, cities in by_prefix.items()
        if prefix is not None
        for pair in combinations(cities, 2)
    }
    groups = brute_force.connected_components(
        counts, [pair for pair in pairs if brute_force.edit_distance(*pair) <= 2]
    )
    expected = [
        (
            city,
            counts[city],
            min(group, key=lambda name: (-counts[name], name)),
            len(group),
        )
        for city, group in groups.items()
    ]
    assert_rows_equal(reports.city_spelling_groups(spark, data_dir), expected)


def test_approx_key_growth_is_within_tolerance(spark, data_dir):
    values = defaultdict(set)
    for row in read_table(data_dir, "raw_order_items"):
        for name in ORDER_ITEMS.foreign_keys:
            values[name, row["export_date"].replace(day=1)] |= {row[name]} - {None}
    result = profiles.approx_key_growth(spark, data_dir).collect()
    assert sorted((row.column_name, row.export_month) for row in result) == sorted(
        values
    )
    for name, month, month_keys, total_keys in result:
        cumulative_keys = set().union(
            *[
                keys
                for (column, day), keys in values.items()
                if column == name and day <= month
            ]
        )
        assert month_keys == pytest.approx(len(values[name, month]), rel=0.05, abs=2)
        assert total_keys == pytest.approx(len(cumulative_keys), rel=0.05, abs=2)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    products = first_per_id(data_dir, "raw_products", "product_id")
    prices = defaultdict(list)
    for row in read_table(data_dir, "raw_order_items"):
        if row["price"] is not None and math.isfinite(row["price"]):
            category = brute_force.clean_text(
                products.get(row["product_id"], {}).get("product_category_name")
            )
            prices["N/A" if category is None else category].append(row["price"])
    result = profiles.approx_price_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(c, p, len(prices[c])) for c in prices for p in (1, 25, 50, 75, 99)],
    )
    for category, percentile, count, price in result:
        ordered = sorted(prices[category])
        tolerance = 0.005 * count + 1
        assert price in ordered
        assert (
            bisect_left(ordered, price) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(ordered, price) + tolerance
        )


def test_approx_hot_keys_match_exact_counts(spark, data_dir):
    rows = read_table(data_dir, "raw_order_items")
    counts = Counter(
        (name, row[name])
        for row in rows
        for name in ORDER_ITEMS.foreign_keys
        if row[name] is not None
    )
    expected = [
        (*key, count, len(rows))
        for key, count in counts.items()
        if 100 * count >= len(rows)
    ]
    assert_rows_equal(profiles.approx_hot_keys(spark, data_dir), expected)


def test_new_key_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    rows = read_table(data_dir, "raw_order_items")
    loaded_keys = {
        (row["order_id"], row["order_item_id"])
        for row in rows
        if is_before_go_live(row)
    }
    result = profiles.approx_new_key_screen(spark, data_dir).collect()
    assert sorted(row.row_no for row in result) == [
        row["row_no"] for row in rows if not is_before_go_live(row)
    ]
    assert all(row.maybe_loaded for row in result if row[1:3] in loaded_keys)
    false_positive_flags = [
        flag
        for *key, flag in {row[1:] for row in result}
        if tuple(key) not in loaded_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_approx_key_containment_is_within_tolerance(spark, data_dir):
    values = {
        f"raw_{spec.name}.{name}": {
            row[name] for row in read_table(data_dir, f"raw_{spec.name}")
        }
        - {None}
        for spec in MARKETPLACE
        for name in spec.schema.names
        if name.endswith("_id") and name != "order_item_id"
    }
    result = profiles.approx_key_containment(spark, data_dir).collect()
    pairs = [
        (a, b) for a in values for b in values if a.split(".")[0] != b.split(".")[0]
    ]
    assert_rows_equal([row[:2] for row in result], pairs)
    for child, parent, containment in result:
        assert containment == pytest.approx(
            len(values[child] & values[parent]) / len(values[child]), abs=0.05
        )


def test_weight_imputation_beats_baseline(spark, data_dir):
    products = first_per_id(data_dir, "raw_products", "product_id")
    weights = {key: row["product_weight_g"] for key, row in products.items()}
    labels = {
        key: weight for key, weight in weights.items() if 0 < (weight or 0) < math.inf
    }
    training = {
        key: weight
        for key, weight in labels.items()
        if is_before_go_live(products[key])
    }
    result = estimates.impute_product_weight(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(key, labels.get(key)) for key in products if key not in training],
    )
    assert all(0 < row.predicted_weight_g < math.inf for row in result)

    holdout = [row[1:] for row in result if row.known_weight_g]
    baseline = statistics.median(training.values())
    if len(holdout) >= 50:
        error = statistics.median(
            abs(estimate / weight - 1) for weight, estimate in holdout
        )
        assert (
            error
            <= statistics.median(abs(baseline / weight - 1) for weight, _ in holdout)
            / 2
        )


def assert_beats_baseline(
    result: list, labels: dict, rows: dict, min_samples: int, min_gain: float
) -> None:
    training = {
        key: label for key, label in labels.items() if is_before_go_live(rows[key])
    }
    assert_rows_equal(
        [row[:2] for row in result],
        [(key, labels.get(key)) for key in rows if key not in training],
    )
    assert {predicted for *_, predicted in result} <= set(training.values())
    holdout = [row[1:] for row in result if row[1] is not None]
    baseline = statistics.mode(training.values())
    if len(holdout) >= min_samples:
        accuracy_gain = statistics.mean(
            (predicted == label) - (baseline == label) for label, predicted in holdout
        )
        assert accuracy_gain >= min_gain


def test_category_imputation_beats_baseline(spark, data_dir):
    products = first_per_id(data_dir, "raw_products", "product_id")
    categories = {
        key: brute_force.clean_text(row["product_category_name"])
        for key, row in products.items()
    }
    labels = {
        key: name for key, name in categories.items() if name not in (None, "", "N/A")
    }
    assert_beats_baseline(
        estimates.impute_product_category(spark, data_dir).collect(),
        labels,
        products,
        50,
        0.2,
    )


def test_review_score_imputation_beats_baseline(spark, data_dir):
    reviews = first_per_id(data_dir, "raw_order_reviews", "review_id")
    labels = {
        key: row["review_score"]
        for key, row in reviews.items()
        if row["review_score"] in (1, 2, 3, 4, 5)
    }
    assert_beats_baseline(
        estimates.impute_review_score(spark, data_dir).collect(),
        labels,
        reviews,
        200,
        0.15,
    )


def test_late_delivery_risk_meets_auc_threshold(spark, data_dir):
    expected = []
    for key, row in first_per_id(data_dir, "raw_orders", "order_id").items():
        purchased_at, promised_at, delivered_at = (
            brute_force.parse_time(row[name])
            for name in ("purchased_at", "promised_at", "delivered_at")
        )
        if (
            purchased_at
            and promised_at
            and not (delivered_at and is_before_go_live(row))
        ):
            expected.append((key, delivered_at and delivered_at > promised_at))
    result = estimates.predict_late_delivery(spark, data_dir).collect()
    assert_rows_equal([row[:2] for row in result], expected)
    assert all(0 <= row.late_risk <= 1 for row in result)

    late, on_time = (
        [row.late_risk for row in result if row.was_late is outcome]
        for outcome in (True, False)
    )
    if min(len(late), len(on_time)) >= 50:
        assert (
            statistics.fmean((a > b) + (a == b) / 2 for a in late for b in on_time)
            >= 0.72
        )


def test_delivery_zones_form_compact_clusters(spark, data_dir):
    points = defaultdict(list)
    for _, _, prefix, lat, lng, *_ in map(
        dict.values, read_table(data_dir, "raw_geolocation")
    ):
        if None not in (prefix, lat, lng) and abs(lat) <= 90 and abs(lng) <= 180:
            points[prefix].append((lat, lng))
    result = estimates.delivery_zones(spark, data_dir).collect()
    medians = [
        (prefix, *map(statistics.median_low, zip(*coords)))
        for prefix, coords in points.items()
    ]
    assert_rows_equal([row[:3] for row in result], medians)

    centroids = {row.zone_no: row[4:] for row in result}
    assert set(centroids) <= set(range(12)) and all(
        centroids[row.zone_no] == row[4:] for row in result
    )
    for row in result:
        assert (
            math.dist(row[1:3], row[4:])
            <= min(math.dist(row[1:3], centroid) for centroid in centroids.values())
            + 1e-9
        )
    total_sum_of_squares = len(result) * sum(
        statistics.pvariance(axis) for axis in zip(*[row[1:3] for row in result])
    )
    assert (
        sum(math.dist(row[1:3], row[4:]) ** 2 for row in result)
        <= 0.15 * total_sum_of_squares
    )
