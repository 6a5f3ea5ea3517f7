"""Star schema surrogate keys stay stable and facts stay correct across incremental loads."""

from math import nan

import pytest

from shelfline.plans.loading.star import (
    STAR_DIMENSIONS,
    write_star,
    build_star_schema,
    read_star,
)
from shelfline.sql_specs import expand_sql
from tests.builders import DAY_1, DAY_2, DAY_3, product, products, values
from tests.comparing import assert_same_rows, connect

DIMENSION_KEYS = [dimension.key for dimension in STAR_DIMENSIONS]


def test_surrogate_keys_are_stable_and_reloads_are_idempotent(
    spark, stores, join_strategy
):
    edge_values = {"title": None, "weight": nan, "tags": ["a", None], "brand": None}
    day1_rows = [
        product(1, **edge_values),
        product(2, tags=None),
        product(2, price=1.0, brand="Loser"),
    ]
    write_star(products(spark, *day1_rows), stores.star)
    day1_keys = values(read_star(spark, stores.star), "id", *DIMENSION_KEYS)

    day2_rows = [
        product(1, dt=DAY_2, price=5.0, **edge_values),
        product(2, dt=DAY_2, tags=[], category=""),
    ]
    for _ in range(2):
        assert write_star(products(spark, *day2_rows), stores.star).n_rows == 2

    assert (
        values(read_star(spark, stores.star, [DAY_1]), "id", *DIMENSION_KEYS)
        == day1_keys
    )
    unchanged, changed = values(
        read_star(spark, stores.star, [DAY_2]), "id", *DIMENSION_KEYS
    )
    assert unchanged == day1_keys[0]
    assert [a == b for a, b in zip(changed, day1_keys[1], strict=True)] == [
        True,
        False,
        False,
        True,
    ]
    assert [
        dimension.read(spark, stores.star).count() for dimension in STAR_DIMENSIONS
    ] == [3, 2, 2]


def test_empty_reload_deletes_partition_facts(spark, stores):
    write_star(products(spark, product(), product(dt=DAY_3)), stores.star)
    write_star(products(spark), stores.star, [DAY_3])
    assert values(read_star(spark, stores.star), "dt") == [DAY_1]


@pytest.mark.parametrize("tables", ["given", "odd"])
def test_facts_match_daily_rows_and_keys_map_one_to_one_to_members(
    request, spark, tables
):
    fixture_name, suffix = (
        ("data_dir", "/sf0.001") if tables == "given" else ("odd_dir", "")
    )
    sf_dir = f"{request.getfixturevalue(fixture_name)}{suffix}"
    facts = build_star_schema(spark, sf_dir).toArrow()
    fact_cols = ", ".join(
        name for name in facts.column_names if name not in DIMENSION_KEYS
    )
    with connect(sf_dir) as connection:
        connection.register("facts", facts)
        connection.execute(
            expand_sql("CREATE VIEW kept AS {{warehouse_products > daily_rows}}")
        )
        results = (
            connection.sql(f"SELECT {fact_cols} FROM {view}")
            for view in ("facts", "kept")
        )
        assert_same_rows(*(result.fetchall() for result in results))
        for dimension in STAR_DIMENSIONS:
            attribute_cols = ", ".join(f"kept.{name}" for name in dimension.columns)
            distinct_counts = {
                len(
                    connection.sql(
                        f"SELECT DISTINCT {cols} FROM facts JOIN kept USING (dt, id)"
                    )
                )
                for cols in (
                    dimension.key,
                    attribute_cols,
                    f"{dimension.key}, {attribute_cols}",
                )
            }
            assert len(distinct_counts) == 1
