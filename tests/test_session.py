import pytest

from portledger.session import (
    override_sql_conf,
    get_parallelism,
    run_concurrently,
    repartition_if_small,
)


def test_override_sql_conf_restores_settings_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "4000",
        "spark.sql.files.maxRecordsPerFile": "1",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(ZeroDivisionError), override_sql_conf(spark, overrides):
        assert get_parallelism(spark) == 4000
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(10, False), (10**6, True), (10**12, False)]
)
def test_repartition_if_small_skips_tiny_and_large_tables(spark, rows, is_shuffled):
    df = spark.range(rows)
    assert (repartition_if_small(df, "id") is not df) == is_shuffled
