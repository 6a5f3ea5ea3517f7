"""Raw table loads and schema evolution preserve all values. Edge-case JSON is synthetic."""

import pytest

from shelfline.plans.ingest.raw_files import restore_raw_files
from shelfline.plans.loading import raw_table
from shelfline.plans.loading.raw_table import (
    add_raw_days,
    describe_raw_table,
    read_raw_table,
)
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    line,
    make_raw_lines_df,
    values,
)


def write_raw_zone(spark, stores, texts_by_day: dict[str, list[str]]) -> None:
    rows = [line(text, dt=day) for day, texts in texts_by_day.items() for text in texts]
    restore_raw_files(make_raw_lines_df(spark, *rows), stores.raw)


def add(spark, stores, *days: str) -> None:
    for day in days:
        add_raw_days(spark, stores.raw, stores.raw_table, [day])


@pytest.mark.parametrize("order", [(DAY_1, DAY_2, DAY_3), (DAY_3, DAY_1, DAY_2, DAY_1)])
def test_type_widening_preserves_source_text_in_any_load_order(spark, stores, order):
    day1_json = '{"id": 9007199254740993, "n": 7, "tags": [1, "1"], "box": {"a": 1.0}, "late": null}'
    day2_json = '{"id": 1.50, "n": 0.5, "late": true, "box": {}}'
    day3_json = '{"id": "x", "tags": "[]", "box": false}'
    write_raw_zone(
        spark,
        stores,
        {
            DAY_1: [day1_json, '{"id": '],
            DAY_2: [day2_json],
            DAY_3: [day3_json, day3_json],
        },
    )
    add(spark, stores, *order)

    df = spark.read.option("mergeSchema", "true").parquet(stores.raw_table)
    assert values(df, "id", "n", "tags", "box", "late") == [
        ("1.50", 0.5, None, "{}", True),
        ("9007199254740993", 7.0, '[1,"1"]', '{"a":1.0}', None),
        ("x", None, "[]", "false", None),
        ("x", None, "[]", "false", None),
    ]


def test_adds_column_per_json_key_without_rewriting_existing_partitions(spark, stores):
    edge_case_json = '{"id": "a", "id": 2, "ID": 1e2, "dt": true, "": [], "a.`b": {"k": 1, "k": "v"}}'
    max_id_json = f'{{"id": {2**63 - 1}, "_spellings": null}}'
    write_raw_zone(
        spark,
        stores,
        {
            DAY_1: [max_id_json, max_id_json],
            DAY_2: [edge_case_json, "{}", "[]"],
            DAY_3: ["not JSON"],
        },
    )
    add(spark, stores, DAY_1)
    original_files = list_data_files(stores.raw_table)
    add(spark, stores, DAY_2, DAY_3)

    assert list_data_files(stores.raw_table, DAY_1) == original_files
    report_df = describe_raw_table(spark, stores.raw_table)
    assert values(report_df, *report_df.columns) == [
        (DAY_1, "", "array", 2, 0, None),
        (DAY_1, "ID", "double", 2, 0, None),
        (DAY_1, "_spellings", "string", 2, 0, None),
        (DAY_1, "a.`b", "struct", 2, 0, None),
        (DAY_1, "dt", "boolean", 2, 0, None),
        (DAY_1, "id", "long", 2, 2, 2.0**64),
        (DAY_2, "", "array", 2, 1, None),
        (DAY_2, "ID", "double", 2, 1, 100.0),
        (DAY_2, "_spellings", "string", 2, 0, None),
        (DAY_2, "a.`b", "struct", 2, 1, None),
        (DAY_2, "dt", "boolean", 2, 1, None),
        (DAY_2, "id", "long", 2, 1, 2.0),
    ]
    assert read_raw_table(spark, stores.raw_table).where("id = 2").first().a__b == {
        "k": "v"
    }


def test_type_widening_recovers_from_interrupted_commit(spark, stores, monkeypatch):
    def delete_partition_files_and_fail(*_):
        for path in list_data_files(stores.raw_table, DAY_1):
            path.unlink()
        raise InterruptedError

    write_raw_zone(
        spark,
        stores,
        {DAY_1: ['{"id": 1}'], DAY_2: ['{"id": "b"}'], DAY_3: ['{"id": 3}']},
    )
    add(spark, stores, DAY_1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            raw_table, "overwrite_partitions", delete_partition_files_and_fail
        )
        add(spark, stores, DAY_2)
    add(spark, stores, DAY_3)
    df = read_raw_table(spark, stores.raw_table)
    assert values(df, "dt", "id") == [(DAY_1, "1"), (DAY_2, "b"), (DAY_3, "3")]


def test_reloaded_partition_can_widen_column_type(spark, stores):
    for text in ('{"id": 1}', '{"id": 1.5}'):
        write_raw_zone(spark, stores, {DAY_1: [text]})
        add(spark, stores, DAY_1)
    assert values(read_raw_table(spark, stores.raw_table), "id") == [1.5]


def test_handles_initial_partitions_without_json_keys(spark, stores):
    write_raw_zone(spark, stores, {DAY_1: ["7"], DAY_2: ["{}"], DAY_3: ['{"id": 3}']})
    add(spark, stores, DAY_1, DAY_2, DAY_3)
    report_df = describe_raw_table(spark, stores.raw_table)
    assert values(report_df, "dt", "n_rows", "n_values") == [
        (DAY_2, 1, 0),
        (DAY_3, 1, 1),
    ]
