"""Test jobs with no SQL equivalent against brute force, exact counts or held-out products."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfline.plans.matching.relistings import relisted_product_groups
from shelfline.plans.models.categories import (
    predict_missing_category,
    predict_categories,
)
from shelfline.plans.models.prices import expected_price_model, flag_suspicious_prices
from shelfline.plans.models.stockouts import backtest_last_week, forecast_stockouts
from shelfline.plans.quality import sketches
from shelfline.plans.quality.price_limits import (
    compute_sigma_clipped_ranges,
    trimmed_price_limits,
)
from shelfline.plans.reports.tags import find_cooccurring_tags
from shelfline.sources.tables import read_table
from shelfline.sql_specs import expand_sql
from tests.builders import DAY_4, product, products, values
from tests.comparing import assert_same_rows, connect


@pytest.fixture(params=["given", "odd"])
def folder(request, data_dir, odd_dir):
    return f"{data_dir}/sf0.1" if request.param == "given" else odd_dir


def fetch_rows(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_relisted_groups_match_brute_force_connected_components(spark, folder):
    columns = "id, title, category, weight, width, height, depth"
    rows = fetch_rows(folder, f"SELECT DISTINCT {columns} FROM warehouse_products")
    match_keys = [
        (tuple(re.findall("[^ \t\r\n]+", (row[1] or "").lower())), row[0])
        for row in rows
    ]
    match_keys += [
        (row[2:], row[0])
        for row in rows
        if all(x and 0 < x < math.inf for x in row[3:])
    ]
    linked_ids = [ids for key, ids in group_by_key(match_keys).items() if key]

    components = {row[0]: row[0] for row in rows}
    while unmerged := [
        ids for ids in linked_ids if len({components[id] for id in ids}) > 1
    ]:
        for ids in unmerged:
            components |= dict.fromkeys(ids, min(components[id] for id in ids))
    sizes = Counter(components.values())
    expected = [
        (id, component_id, sizes[component_id])
        for id, component_id in components.items()
    ]
    assert_same_rows(relisted_product_groups(spark, folder).collect(), expected)


def compute_trim_stats(category: str, prices: list[float]) -> tuple:
    logs = np.log(prices)
    while (
        len(set(logs)) > 1
        and (is_outlier := abs(logs - logs.mean()) > 3 * logs.std() + 1e-12).any()
    ):
        logs = logs[~is_outlier]
    low, high = np.exp(logs.mean() + np.array([-3, 3]) * logs.std()).tolist()
    return category, len(logs), len(prices) - len(logs), low, high


def test_price_limits_match_in_memory_sigma_clipping(spark, folder):
    sql = "SELECT category, price FROM {{warehouse_products > daily_rows}} WHERE price > 0"
    expected = [
        compute_trim_stats(*group)
        for group in group_by_key(fetch_rows(folder, sql)).items()
    ]
    assert_same_rows(trimmed_price_limits(spark, folder).collect(), expected)


def test_sigma_clipping_runs_to_convergence_and_keeps_boundary_prices(
    spark, join_strategy
):
    groups = {
        "peeled": [10.0] * 30 + [10 * math.exp(4.0**-n) for n in range(6)],
        "exactly three deviations": [7.3] * 9 + [730.0],
        "close": [999_999.998, 999_999.999] * 8 + [0.01],
        "single": [0.1],
    }
    pairs = [
        (category, price) for category, prices in groups.items() for price in prices
    ]
    rows = [
        product(n, category=category, price=price)
        for n, (category, price) in enumerate(pairs)
    ]
    actual = compute_sigma_clipped_ranges(products(spark, *rows)).collect()
    assert_same_rows(actual, [compute_trim_stats(*group) for group in groups.items()])
    assert sorted(row.n_removed for row in actual) == [0, 0, 1, 6]


def test_tag_cooccurrence_does_not_truncate_long_lists(spark, join_strategy):
    rng = random.Random(2)
    tag_lists = [
        rng.sample([f"t{n}" for n in range(170)], size)
        for size in (150, 129, 64, 65, 2)
    ]
    tag_lists += [tag_lists[0], []]
    tag_counts = Counter(tag for tags in tag_lists for tag in tags)
    pair_counts = Counter(
        pair for tags in tag_lists for pair in combinations(sorted(tags), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            tag_counts[a],
            tag_counts[b],
            n * len(tag_lists) / (tag_counts[a] * tag_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    products_df = products(
        spark, *(product(n, tags=tags) for n, tags in enumerate(tag_lists))
    )
    assert_same_rows(find_cooccurring_tags(products_df).collect(), expected)


FIELD_VALUES_SQL = """
    (SELECT dt, id::VARCHAR AS id, title, brand, category FROM {{raw_products > read_values}})
    UNPIVOT INCLUDE NULLS (value FOR field IN (id, title, brand, category))
"""


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sql = f"""
        SELECT period, field, count(value), count(DISTINCT value)
        FROM (SELECT *, unnest([dt, dt[:7], 'all']) AS period FROM {FIELD_VALUES_SQL})
        WHERE field <> 'category' GROUP BY ALL
    """
    actual = sorted(sketches.approx_distinct_counts(spark, folder).collect())
    for estimate, exact in zip(actual, sorted(fetch_rows(folder, sql)), strict=True):
        assert estimate[:3] == exact[:3]
        assert abs(estimate.approx_distinct - exact[3]) <= max(2, 0.05 * exact[3])


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = """SELECT category, price FROM {{raw_products > typed_records}}
             WHERE isfinite(price) AND price >= 0"""
    rows = fetch_rows(folder, sql)
    groups = group_by_key(rows) | {None: [price for _, price in rows]}
    actual = sketches.approx_price_quantiles(spark, folder).collect()
    assert Counter(row.category for row in actual) == dict.fromkeys(groups, 5)
    for category, pct, n, estimate in actual:
        prices = np.array(groups[category])
        assert n == len(prices) and estimate in prices
        assert (prices < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (prices <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_all_heavy_hitters_are_found_with_bounded_count_error(spark, folder):
    ((n_total,),) = fetch_rows(folder, "SELECT count(*) FROM raw_products")
    sql = f"SELECT field, value, count(*) FROM {FIELD_VALUES_SQL} WHERE value IS NOT NULL GROUP BY ALL"
    exact = {(field, value): n for field, value, n in fetch_rows(folder, sql)}
    actual = sketches.approx_frequent_values(spark, folder).collect()
    assert {key for key, n in exact.items() if n >= 0.01 * n_total} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert row.n_total == n_total and exact[row[:2]] >= 0.005 * n_total
        assert abs(row.approx_count - exact[row[:2]]) <= max(1, 0.001 * n_total)


def fetch_staged_ids(folder: str, column: str) -> list[tuple]:
    sql = f"SELECT id, {column}, id NOT IN (SELECT id FROM warehouse_products) FROM "
    return fetch_rows(folder, sql + "{{staged_products > latest_rows}}")


def test_classifier_covers_all_staged_products_and_meets_held_out_accuracy(
    spark, folder
):
    sql = "SELECT category FROM {{warehouse_products > latest_rows}} WHERE category <> 'misc'"
    train_labels = {category for (category,) in fetch_rows(folder, sql)}
    actual = predict_missing_category(spark, folder).collect()
    assert_same_rows([row[:3] for row in actual], fetch_staged_ids(folder, "category"))
    assert all(
        row.predicted_category in train_labels and 0 <= row.confidence <= 1
        for row in actual
    )
    held_out = [row for row in actual if row.is_new and row.category in train_labels]
    n_correct = sum(row.category == row.predicted_category for row in held_out)
    assert n_correct >= 0.7 * len(held_out)


def test_classifier_handles_duplicate_unseen_and_null_text(spark, join_strategy):
    train_rows = [
        product(n, title="saw", tags=None, category="tools") for n in range(3)
    ]
    train_rows += [product(n, title="lamp", tags=["bright"]) for n in range(3, 5)]
    texts = [
        ("LAMP", None),
        ("LAMP", None),
        (None, [" Bright"]),
        (None, None),
        ("zzz", [None]),
    ]
    staged_df = products(
        spark,
        *(product(n, title=title, tags=tags) for n, (title, tags) in enumerate(texts)),
    )
    actual = sorted(
        predict_categories(products(spark, *train_rows), staged_df).collect()
    )
    assert [row.predicted_category for row in actual] == ["lights"] * 3 + ["tools"] * 2
    assert actual[0].confidence == actual[1].confidence
    assert actual[3].confidence == actual[4].confidence == pytest.approx(0.6)


def test_models_handle_insufficient_training_data(spark):
    unusable_df = products(spark, product(category="misc", price=0.0))
    staged_df = products(spark, product(2))
    assert tuple(predict_categories(unusable_df, staged_df).first()) == (
        2,
        "lights",
        True,
        None,
        None,
    )
    assert (
        0
        < flag_suspicious_prices(unusable_df, staged_df).first().expected_price
        < math.inf
    )
    assert flag_suspicious_prices(
        staged_df, staged_df
    ).first().expected_price == pytest.approx(19.5)
    assert backtest_last_week(products(spark, product(), product(dt=DAY_4))).isEmpty()
    one_week_df = products(spark, product(), product(dt="2025-01-08", stock=0))
    assert values(backtest_last_week(one_week_df), "ran_out", "risk") == [(True, 0.5)]


def test_expected_prices_are_valid_and_beat_median_baseline_on_new_products(
    spark, folder
):
    actual = expected_price_model(spark, folder).collect()
    assert_same_rows([row[:3] for row in actual], fetch_staged_ids(folder, "price"))
    for _, price, _, expected, is_suspicious in actual:
        assert 0 < expected < math.inf
        assert is_suspicious == (
            math.isnan(price) or price > 5 * expected or price < expected / 5
        )

    sql = (
        "SELECT median(price) FROM {{warehouse_products > latest_rows}} WHERE price > 0"
    )
    ((median,),) = fetch_rows(folder, sql)
    if held_out := [row for row in actual if row.is_new and 0 < row.price < math.inf]:
        error = statistics.median(
            abs(math.log(row.price / row.expected_price)) for row in held_out
        )
        baseline = statistics.median(
            abs(math.log(row.price / median)) for row in held_out
        )
        assert error <= 0.7 * baseline


def test_stockout_forecast_returns_expected_products_and_outcomes(spark, folder):
    sql = """
        WITH kept AS {{warehouse_products > daily_rows}}
        SELECT id, dt, stock, EXISTS (
            FROM kept AS later
            WHERE later.id = k.id AND later.stock = 0
              AND later.dt::DATE - k.dt::DATE BETWEEN 1 AND 7
        )
        FROM kept AS k
        WHERE stock > 0
          AND dt = (SELECT max(dt) FROM kept WHERE dt::DATE + 7 <= (SELECT max(dt)::DATE FROM kept))
    """
    actual = forecast_stockouts(spark, folder).collect()
    assert_same_rows([row[:4] for row in actual], fetch_rows(folder, sql))
    assert actual and all(0 <= row.risk <= 1 for row in actual)


def test_stockout_forecast_meets_auc_threshold_without_data_leakage(spark, data_dir):
    warehouse_df = read_table(spark, f"{data_dir}/sf0.1", "warehouse_products")
    forecast = backtest_last_week(warehouse_df).collect()
    positives, negatives = (
        np.array([r.risk for r in forecast if r.ran_out == label])
        for label in (True, False)
    )
    assert np.mean(np.sign(positives[:, None] - negatives) / 2 + 0.5) >= 0.85

    masked_stock = when(col("dt") > forecast[0].cutoff_dt, 0).otherwise(col("stock"))
    rerun_df = backtest_last_week(warehouse_df.withColumn("stock", masked_stock))
    assert_same_rows(
        values(rerun_df, "id", "risk"), [(row.id, row.risk) for row in forecast]
    )


def test_classifier_distinguishes_many_categories_with_shared_tokens(spark):
    names = [f"kind{a} size{b}" for a in range(21) for b in range(21)]
    rows = [
        product(n, title=name, category=name, tags=None) for n, name in enumerate(names)
    ]
    actual = predict_categories(
        products(spark, *rows), products(spark, *rows)
    ).collect()
    assert sum(row.category == row.predicted_category for row in actual) == len(names)
