"""Tests for schema evolution: source columns that are added, dropped or widened between extracts."""

from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)
from portledger.plans.ingest import jobs as ingest
from portledger.plans.ingest.appliance_views import load_posture
from portledger.sources.daily_log import DailyLog
from portledger.sources.evolution import SchemaConflict, widen_type
from portledger.sources.retained_log import RetainedLog
from portledger.sources.stored_table import StoredTable
from portledger.sources.tables import read_as_stored
from tests.support import make_arrow_table, parse_time, collect_rows, table, write_table

KEY_COLUMNS_DDL = "id bigint, timestamp timestamp_ntz"
OLD = parse_time("01 08:00")
MIDDLE = parse_time("20 08:00")
NEW = parse_time("30 08:00")
WEEK_WINDOW = (parse_time("30 12:00"), timedelta(days=7))
EXTRACTS = [
    (
        f"{KEY_COLUMNS_DDL}, code int, port string",
        [(1, OLD, 1, "a"), (2, MIDDLE, 2, "b"), (2, MIDDLE, 2, "b")],
    ),
    (
        f"{KEY_COLUMNS_DDL}, code int, port string, tag string".upper(),
        [(2, MIDDLE, 2, "b", "x"), (3, NEW, 3, "c", None)],
    ),
    (
        f"tag string, {KEY_COLUMNS_DDL}, code bigint",
        [(None, 3, NEW, 3), ("z", 4, NEW, 2**40), ("y", 5, MIDDLE, None)],
    ),
]
SCALAR_TYPES = [
    NullType(),
    ByteType(),
    IntegerType(),
    LongType(),
    FloatType(),
    DoubleType(),
    StringType(),
]
SCALAR_TYPES += [
    DecimalType(9, 2),
    DecimalType(30, 25),
    DateType(),
    TimestampNTZType(),
    TimestampType(),
]


@given(st.lists(st.sampled_from(SCALAR_TYPES), min_size=2, max_size=4))
def test_type_widening_is_order_independent(data_types):
    def widen_or_none(ordered_types):
        try:
            return reduce(
                lambda acc, data_type: widen_type(acc, data_type, "column"),
                ordered_types,
            )
        except SchemaConflict:
            return None

    assert len(set(map(widen_or_none, permutations(data_types)))) == 1


@pytest.mark.parametrize(
    "kinds",
    [
        (LongType(), DoubleType()),
        (IntegerType(), StringType()),
        (TimestampType(), TimestampNTZType()),
        (DecimalType(38, 0), DecimalType(3, 2)),
        (ArrayType(IntegerType()), IntegerType()),
    ],
)
def test_lossy_widening_raises_schema_conflict(kinds):
    with pytest.raises(SchemaConflict, match="column code"):
        widen_type(*kinds, "code")


def test_read_merges_file_schemas_using_widest_types(spark, tmp_path):
    row_by_schema = {
        "n int, share decimal(4,2), rate float, count int, seen date, tags array<struct<a: int>>": (
            1,
            Decimal("1.25"),
            0.5,
            7,
            date(2024, 1, 2),
            [{"a": 1}],
        ),
        "N bigint, share decimal(20,3), rate double, count decimal(3,1), seen timestamp_ntz, site string": (
            2**40,
            Decimal("0.125"),
            0.1,
            Decimal("0.5"),
            NEW,
            "north",
        ),
        "n smallint, tags array<struct<b: string, a: bigint>>": (
            2,
            [{"b": "x", "a": 2**40}],
        ),
    }
    (tmp_path / "view.parquet").mkdir()
    for file_index, (schema, row) in enumerate(row_by_schema.items()):
        pq.write_table(
            make_arrow_table(schema, [row]),
            tmp_path / f"view.parquet/extract [{file_index}].parquet",
        )
    merged_df = read_as_stored(spark, str(tmp_path), "view")
    assert sorted(
        collect_rows(merged_df, *"n share rate count seen tags site".split())
    ) == [
        (1, Decimal("1.25"), 0.5, 7, parse_time("02 00:00"), [(1, None)], None),
        (2, None, None, None, None, [(2**40, "x")], None),
        (2**40, Decimal("0.125"), 0.1, Decimal("0.5"), NEW, None, "north"),
    ]


def test_uncommitted_batch_does_not_change_schema(spark, tmp_path, stop_at_marker):
    def open_table():
        return StoredTable(spark, str(tmp_path), partition_by="key")

    open_table().append(table(spark, "key int", [(1,)]))
    with stop_at_marker("batch"), pytest.raises(InterruptedError):
        open_table().append(table(spark, "key int, note int", [(2, 2)]))
    open_table().append(table(spark, "key int, note string", [(3, "three")]))
    assert sorted(collect_rows(open_table().read())) == [(1, None), (3, "three")]
    with pytest.raises(SchemaConflict, match="divided by key"):
        open_table().append(table(spark, "key bigint", [(1,)]))


@pytest.mark.parametrize("steps", [(0, 1, 2, 1), (2, 0, "archive", 1)])
def test_columns_are_preserved_in_any_load_compact_and_archive_order(
    spark, tmp_path, steps
):
    for step in (*steps, "archive"):
        log = RetainedLog(spark, str(tmp_path))
        if step == "archive":
            log.compact()
            log.expire(*WEEK_WINDOW)
        else:
            log.load(table(spark, *EXTRACTS[step]))
    stored_df = RetainedLog(spark, str(tmp_path)).read().select("tier", "record.*")
    assert sorted(collect_rows(stored_df, "id", "tier", "code", "port", "tag")) == [
        (1, "archive", 1, "a", None),
        (2, "archive", 2, "b", "x"),
        (3, "live", 3, "c", None),
        (4, "live", 2**40, None, "z"),
        (5, "archive", None, None, "y"),
    ]
    assert len(log.live.read().inputFiles()) == 1


def test_pre_and_post_upgrade_duplicates_in_one_extract_are_merged(spark, tmp_path):
    log = RetainedLog(spark, str(tmp_path))
    schema = f"{KEY_COLUMNS_DDL}, port string, tag string"
    log.load(table(spark, KEY_COLUMNS_DDL, [(1, OLD)]))
    log.load(
        table(
            spark,
            schema,
            [
                (record_id, OLD, *values)
                for record_id in (1, 2)
                for values in (("a", None), (None, "x"))
            ],
        )
    )
    assert sorted(collect_rows(log.live.read(), "id", "port", "tag")) == [
        (1, "a", "x"),
        (2, "a", "x"),
    ]


def test_invalid_extract_leaves_log_unchanged(spark, tmp_path):
    RetainedLog(spark, str(tmp_path)).load(table(spark, *EXTRACTS[2]))
    paths_before = sorted(tmp_path.rglob("*"))
    invalid_extracts = {
        "bigint and double": (
            f"{KEY_COLUMNS_DDL}, extra int, code double",
            [(4, NEW, 1, 0.5)],
        ),
        "needs an id": ("timestamp timestamp_ntz", [(NEW,)]),
        "without an id": (KEY_COLUMNS_DDL, [(9, NEW), (None, NEW)]),
    }
    for expected_error, extract in invalid_extracts.items():
        with pytest.raises(ValueError, match=expected_error):
            RetainedLog(spark, str(tmp_path)).load(table(spark, *extract))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_daily_log_widens_extra_columns_and_rejects_incompatible_types(spark, tmp_path):
    log = DailyLog(spark, str(tmp_path))
    log.load(table(spark, f"{KEY_COLUMNS_DDL}, vlan int", [(1, OLD, 10)]))
    log.load(table(spark, f"{KEY_COLUMNS_DDL}, VLAN bigint", [(2, NEW, 2**40)]))
    with pytest.raises(SchemaConflict):
        log.load(table(spark, f"{KEY_COLUMNS_DDL}, vlan string", [(3, NEW, "guests")]))
    assert sorted(collect_rows(log.read(), "id", "vlan", "day")) == [
        (1, 10, OLD.date()),
        (2, 2**40, NEW.date()),
    ]


def test_load_extract_does_not_shadow_existing_plain_table(spark, tmp_path):
    write_table(tmp_path, "radius_accounting", [{"id": 1}])
    with pytest.raises(FileExistsError):
        ingest.load_extract(
            spark, str(tmp_path), extract="unread", table="radius_accounting"
        )


def test_early_and_late_arriving_posture_conditions_are_joined_to_assessments(
    spark, tmp_path
):
    def load_batch(assessments, conditions):
        assessments_df = table(
            spark, f"{KEY_COLUMNS_DDL}, endpoint_mac_address string", assessments
        )
        conditions_df = table(
            spark,
            "logged_at timestamp_ntz, endpoint_id string, policy string",
            conditions,
        )
        load_posture(RetainedLog(spark, str(tmp_path)), assessments_df, conditions_df)

    load_batch(
        [(1, OLD, "AA"), (3, OLD, "CC")], [(OLD, "AA", "Disk"), (NEW, None, "Early")]
    )
    load_batch([(2, NEW, None)], [(OLD, "AA", "Disk"), (OLD, "AA", "Late")])
    stored_df = (
        RetainedLog(spark, str(tmp_path)).live.read().select("id", "conditions.policy")
    )
    assert sorted(collect_rows(stored_df)) == [
        (1, ["Disk", "Late"]),
        (2, ["Early"]),
        (3, []),
    ]


def test_compare_extract_reports_all_schema_changes_without_writing(spark, tmp_path):
    def get_schema_diff():
        return collect_rows(
            ingest.compare_extract(
                spark, str(tmp_path), extract=f"{tmp_path}/extract", table="log"
            )
        )

    extract_schema = (
        "ID int, timestamp timestamp_ntz, code bigint, port int, tag string"
    )
    table(
        spark, extract_schema, [(2, NEW, 2**40, 1, None), (3, NEW, None, 2, "x")]
    ).write.parquet(f"{tmp_path}/extract")
    assert {change for _, change, *_ in get_schema_diff()} == {"added"}

    log = RetainedLog(spark, f"{tmp_path}/log.parquet")
    log.load(
        table(
            spark,
            f"{KEY_COLUMNS_DDL}, code int, port string, node string",
            [(1, OLD, 1, "a", "n")],
        )
    )
    assert get_schema_diff() == [
        ("id", "kept", "bigint", "int", "bigint", 2),
        ("timestamp", "kept", *["timestamp_ntz"] * 3, 2),
        ("code", "widened", "int", "bigint", "bigint", 1),
        ("port", "conflict", "string", "int", None, 2),
        ("node", "missing", "string", None, "string", 0),
        ("tag", "added", None, "string", "string", 1),
    ]
    assert log.live.labels() == ["0"]


def test_csv_extract_load_casts_to_log_schema_and_is_idempotent(spark, tmp_path):
    RetainedLog(spark, f"{tmp_path}/log.parquet").load(
        table(spark, f"{KEY_COLUMNS_DDL}, code bigint", [(1, OLD, 7)])
    )
    # The export, including its malformed records, is synthetic test data.
    records = [
        f'1,{OLD},"two\nlines",',
        f"2,{NEW},,{2**40}",
        f",{NEW},nobody's,1",
        f"3,{NEW},,many",
        '4,"cut',
    ]
    (tmp_path / "export.csv").write_text(
        "\r\n".join(["ID,Timestamp,Free note,Code", *records]), newline=""
    )
    for _ in range(2):
        ingest.load_csv_extract(
            spark, str(tmp_path), files=f"{tmp_path}/export.csv", table="log"
        )

    log = RetainedLog(spark, f"{tmp_path}/log.parquet")
    assert log.columns().names == ["id", "timestamp", "code", "free note"]
    assert sorted(collect_rows(log.live.read())) == [
        (1, OLD, 7, "two\nlines"),
        (2, NEW, 2**40, None),
    ]
    rejected_rows = collect_rows(
        read_as_stored(spark, str(tmp_path), "log_rejected"), "line_no", "reason"
    )
    assert sorted(rejected_rows) == [
        (5, "id is empty"),
        (6, "code is no bigint"),
        (7, "unclosed quote"),
    ]
