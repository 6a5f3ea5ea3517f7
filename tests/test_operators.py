"""Tests for the generic operators. Non-trivial algorithms are compared against brute force."""

import random
from collections import Counter
from itertools import combinations
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from shelfline.dates import resolve_batch_date
from shelfline.operators import checks, columns
from shelfline.operators.checks import QualityError, quality_gate, validate_suite
from shelfline.operators.components import connected_components
from shelfline.operators.dedup import dedup_by_key, flag_top_row_per_key
from shelfline.operators.hot_keys import LookupTable, with_group_aggregates
from shelfline.operators.running_totals import lower_median, with_running_total
from shelfline.operators.similarity import find_similar_pairs
from shelfline.schemas import LONG, TEXT, struct_of
from tests.builders import table, values
from tests.comparing import assert_same_rows


def test_projection_adds_missing_fields_and_drops_extras(spark):
    df = table(spark, "ID long, extra long", [(1, 2)])
    projected_df = columns.project_fields(df, struct_of(title=TEXT, id=LONG))
    assert projected_df.first().asDict() == {"title": None, "id": 1}


@pytest.mark.parametrize(
    ("dimensions", "expected"),
    [
        ("named_struct('width', '1.5') AS dimensions", (1.5, None)),
        ("named_struct('width', 1, 'depth', 2) AS dimensions", (1.0, 2.0)),
        ("CAST(NULL AS STRING) AS dimensions", (None, None)),
        ("1 AS other", (None, None)),
    ],
)
def test_flatten_struct_handles_missing_fields(spark, dimensions, expected):
    df = spark.sql(f"SELECT {dimensions}")
    flat_df = columns.flatten_struct(df, "dimensions", ["width", "depth"], "double")
    assert "dimensions" not in flat_df.columns
    assert values(flat_df, "width", "depth") == [expected]


def test_double_to_bigint_cast_truncates_or_returns_null(spark):
    df = table(spark, "stock double", [(12.7,), (nan,), (1e30,)])
    assert values(columns.cast_columns(df, {"stock": "bigint"}), "stock") == [
        None,
        None,
        12,
    ]


def test_partition_date_defaults_to_today(spark):
    date_before = resolve_batch_date()
    partition_date = columns.add_partition_column(spark.range(1), "").first().dt
    assert date_before <= partition_date <= resolve_batch_date()
    with pytest.raises(ValueError):
        columns.add_partition_column(spark.range(1), "2025-02-30")


@pytest.mark.parametrize("hot_key_rows", [0, 6, 100])
def test_deduplication_is_independent_of_partitioning(spark, monkeypatch, hot_key_rows):
    monkeypatch.setattr("shelfline.operators.dedup.HOT_KEY_ROWS", hot_key_rows)
    rows = [
        (1, 5.0, "a"),
        (1, nan, None),
        (2, None, "z"),
        (2, -1.0, "a"),
        (2, -1.0, "b"),
    ]
    rows += [(None, 1.0, "￿"), (None, 1.0, "🌿")]
    expected = [(1, nan, None), (2, -1.0, "b"), (None, 1.0, "🌿")]
    for n_partitions in (1, 5):
        df = table(spark, "id long, price double, title string", rows * 3)
        df = df.repartition(n_partitions)
        assert_same_rows(dedup_by_key(df, ["id"], ["price"]).collect(), expected)
        flagged_rows = flag_top_row_per_key(
            df, ["id"], ["price", "title"], "survives"
        ).collect()
        assert_same_rows([row[:3] for row in flagged_rows], rows * 3)
        assert_same_rows([row[:3] for row in flagged_rows if row.survives], expected)


def test_reports_unexpected_count_per_check(spark):
    rows = [(1, 0.0, "a\n"), (1, 10.0, "a\r"), (None, nan, None)]
    rows += [(None, None, "a\n"), (2, 10.5, "")]
    suite = [
        checks.not_null("id"),
        checks.unique("id"),
        checks.unique("name"),
        checks.between("price", 0, 10),
        checks.between("price", low=0),
        checks.regex("name", "^a$"),
        checks.row_count(high=5),
    ]
    df = table(spark, "id long, price double, name string", rows)
    report = validate_suite(df, suite).collect()
    assert [row.unexpected_count for row in report] == [2, 2, 2, 2, 1, 2, None]
    assert [row.success for row in report] == [False] * 6 + [True]
    assert {row.element_count for row in report} == {5}


def test_regex_check_matches_repeated_group_against_entire_long_string(spark):
    texts = [
        prefix + suffix
        for prefix in ("ab", "ab" * 50_000)
        for suffix in ("", "\n", "\r", "c")
    ]
    df = table(spark, "title string", [(text,) for text in (*texts, None)]).repartition(
        2
    )
    assert (
        validate_suite(df, [checks.regex("title", "^(a|b)+$")]).first().unexpected_count
        == 4
    )


def test_bounds_are_exact_for_large_integers(spark):
    df = table(spark, "id long", [(2**53,), (2**53 + 1,)])
    report_df = validate_suite(df, [checks.between("id", high=float(2**53))])
    assert report_df.first().unexpected_count == 1


def test_quality_gate_raises_with_full_report(spark):
    suite = [checks.not_null("id"), checks.unique("id"), checks.row_count(low=1)]
    df = spark.range(3)
    assert quality_gate(df, suite) is df
    with pytest.raises(QualityError, match="row_count: 0 rows") as exc_info:
        quality_gate(df.where("id < 0"), suite)
    assert [row.success for row in exc_info.value.report] == [True, True, False]


def test_lookup_result_is_independent_of_join_strategy(spark, join_strategy):
    keys = ["hot"] * 50 + ["cold", "absent", None]
    df = table(spark, "key string", [(key,) for key in keys]).repartition(4)
    lookup_df = table(
        spark, "key string, n long", [("hot", 1), ("cold", 2), ("unused", 3)]
    )
    joined_df = LookupTable.store(lookup_df, ["key"]).attach_to(df, "left")
    expected = {("hot", 1): 50, ("cold", 2): 1, ("absent", None): 1, (None, None): 1}
    assert Counter(map(tuple, joined_df.collect())) == expected


def test_adds_group_aggregates_to_every_row_of_hot_key(spark, join_strategy):
    df = spark.range(1000).withColumn("key", least("id", lit(2)))
    aggregates = {"n": (F.sum, lit(1)), "top": (F.max, col("id"))}
    result_df = with_group_aggregates(df, ["key"], col("id"), **aggregates)
    assert Counter(values(result_df, "key", "n", "top")) == {
        (0, 1, 0): 1,
        (1, 1, 1): 1,
        (2, 998, 999): 998,
    }


def test_running_totals_and_medians_are_correct_across_buckets(spark, join_strategy):
    rng = random.Random(3)
    rows = [(rng.choice("aaaabc"), float(rng.randrange(150))) for _ in range(900)]
    rows += [("single", 1.0), ("even", 1.0), ("even", 2.0)]
    groups = {key: sorted(x for k, x in rows if k == key) for key, _ in rows}
    df = table(spark, "key string, price double", rows)

    medians = dict(lower_median(df, ["key"], "price", "median").collect())
    assert medians == {
        key: group[(len(group) - 1) // 2] for key, group in groups.items()
    }
    totals_df = with_running_total(
        df.groupBy("key", "price").count(), ["key"], "price", "count"
    )
    assert values(totals_df, "key", "price", "count_so_far", "count_total") == sorted(
        (key, x, sum(other <= x for other in groups[key]), len(groups[key]))
        for key, x in set(rows)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = list(zip(path, path[1:], strict=False)) + [
        (999, n) for n in range(500, 600)
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges += [(7, 7), (2000, 2000), edges[0], edges[0][::-1], (-(2**63), 2**63 - 1)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    result_df = connected_components(table(spark, "a long, b long", edges), "a", "b")
    assert values(result_df, "node", "component") == sorted(
        p for p in labels.items() if p[0] != p[1]
    )


@pytest.mark.parametrize("threshold", [0.55, 0.7, 1.0])
def test_similar_pairs_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr("shelfline.operators.similarity._PIECE_SIZE", 3)
    rng = random.Random(7)
    items = []
    for size in (0, 1, 2, 3, 5, 7, 10, 20, 23, 25, 28, 34, 70):
        vocabulary = [f"w{n}" for n in range(2 * size + 3)]
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(40):
            sampled_tokens = rng.sample(
                base_tokens, size - rng.randrange(size // 4 + 1)
            )
            tokens = sampled_tokens + rng.sample(
                vocabulary, rng.randrange(size // 3 + 2)
            )
            items.append((len(items), rng.choice("aab"), tokens))
    rng.shuffle(items)

    expected = [
        (min(id_a, id_b), max(id_a, id_b), block_a, jaccard)
        for (id_a, block_a, x), (id_b, block_b, y) in combinations(items, 2)
        if block_a == block_b
        and x
        and (jaccard := len({*x} & {*y}) / len({*x, *y})) >= threshold
    ]
    df = table(
        spark, "id long, brand string, words array<string>", [*items, (-1, "a", None)]
    )
    assert_same_rows(
        find_similar_pairs(df, "id", "brand", "words", threshold).collect(), expected
    )
