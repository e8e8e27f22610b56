import fnmatch
import re
import string
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, to_json

from portledger.functions import mac, numbers, patterns, periods, text, times
from portledger.functions.documents import parse_json_strict
from portledger.functions.draws import RowRandom, FeistelPermutation
from tests.support import parse_time, collect_rows, table

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, kind="string") -> list:
    """Evaluate the expression for each input value, exposed as column `x` of type `kind`."""
    return [
        row[0]
        for row in table(spark, f"x {kind}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, cases: dict, kind="string") -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, kind))) == cases
    )


class TestMac:
    def test_normalize(self, spark):
        cases = {
            "AA:BB:CC:DD:EE:FF": "AABBCCDDEEFF",
            " aa:bb-cc.dd_ee/ff ": "AABBCCDDEEFF",
            "aabb.ccdd.eeff\t\n": "AABBCCDDEEFF",
            ": AA:B": " AAB",
            "A:BC": "ABC",
            "10.0.0.1": "10001",
            ":": "",
            None: None,
        }
        assert_expression_results(spark, mac.normalize("x"), cases)

    @hypothesis_settings
    @given(st.lists(st.text("09AFafG:.-_ \t ", max_size=18), min_size=40, max_size=80))
    def test_normalize_matches_python_reference(self, spark, raw_macs):
        expected = [
            value.strip().translate(dict.fromkeys(map(ord, string.punctuation)))
            for value in raw_macs
        ]
        assert evaluate_expression(spark, mac.normalize("x"), raw_macs) == [
            value.upper() for value in expected
        ]

    def test_validation(self, spark):
        valid = [
            "A1B2C3D4E5F6",
            "a1b2.c3d4.e5f6",
            "A1:B2-C3.D4:E5:F6",
            "A..1B2C3D4E5F6",
        ]
        invalid = [
            "A1B2C3D4E5F",
            "A1B2.C3D4E5F6:",
            "O1B2C3D4E5F6",
            " A1B2.C3D4E5F6",
            "A1B2C3-D4E5F6",
            "",
            None,
        ]
        assert_expression_results(
            spark,
            mac.is_mac("x"),
            dict.fromkeys(valid, True)
            | dict.fromkeys([*invalid, "A1B2.C3D4E5F6\n"], False),
        )
        assert_expression_results(
            spark,
            mac.is_hex("x"),
            {"": True, "aF09": True, "aF09\n": False, "a:f": False},
        )

    def test_detects_randomized_addresses(self, spark):
        assert_expression_results(
            spark,
            mac.is_randomized("x"),
            {"02:00": True, "0a:00": True, "0E": True, "03:00": False, "2": False},
        )
        assert_expression_results(
            spark,
            mac.is_randomized("x", ignore_case=False),
            {"0A:00": True, "0a:00": False},
        )
        assert_expression_results(
            spark, mac.randomized_digit("x", "-"), {"0a:00": "a", "00:00": "-"}
        )

    def test_groups_digits_and_extracts_oui_and_nic(self, spark):
        assert_expression_results(
            spark,
            mac.group_digits("x"),
            {"A1B2C3D4E5F6FF": "A1-B2-C3-D4-E5-F6", "A1B": "A1-B----", None: None},
        )
        assert_expression_results(
            spark, mac.group_digits("x", ".", 4), {"A1B2C3D4E5F6": "A1B2.C3D4.E5F6"}
        )
        assert_expression_results(
            spark,
            array(mac.oui("x"), mac.nic("x")),
            {"A1B2C3D4E5F6": ["A1B2C3", "D4E5F6"], "A1": ["A1", ""]},
        )
        with pytest.raises(ValueError):
            mac.group_digits("x", group=5)


class TestTimes:
    # This timestamp falls in the daylight saving time gap, so it doesn't exist in the session time zone.
    IN_THE_GAP = datetime(2024, 3, 10, 2, 34, 56, 780000)

    def test_truncate_ignores_session_time_zone(self, spark):
        grains = [*times.CALENDAR_GRAINS, *times.GRAIN_SECONDS]
        truncated = array(
            *[times.format_time(times.truncate("x", grain)) for grain in grains]
        )
        assert evaluate_expression(
            spark, truncated, [self.IN_THE_GAP], "timestamp_ntz"
        )[0] == [
            "2024-01-01 00:00:00",
            "2024-01-01 00:00:00",
            "2024-03-01 00:00:00",
            "2024-03-10 00:00:00",
            "2024-03-10 02:00:00",
            "2024-03-10 02:34:00",
            "2024-03-10 02:34:56",
        ]

    def test_truncate_floors_pre_epoch_timestamps(self, spark):
        assert_expression_results(
            spark,
            times.truncate("x", "minute"),
            {parse_time("1969-12-31 23:59:59.5"): parse_time("1969-12-31 23:59")},
            "timestamp_ntz",
        )
        with pytest.raises(ValueError, match="fortnight"):
            times.truncate("x", "fortnight")

    def test_format_time(self, spark):
        formatted = array(
            *[
                times.format_time("x", precision)
                for precision in ("day", "millisecond", "microsecond")
            ]
        )
        cases = {
            self.IN_THE_GAP: [
                "2024-03-10",
                "2024-03-10 02:34:56.780",
                "2024-03-10 02:34:56.780000",
            ],
            parse_time("30 12:00"): [
                "2024-01-30",
                "2024-01-30 12:00:00.000",
                "2024-01-30 12:00:00.000000",
            ],
            parse_time("30 12:00:00.999999"): [
                "2024-01-30",
                "2024-01-30 12:00:00.999",
                "2024-01-30 12:00:00.999999",
            ],
        }
        assert_expression_results(spark, formatted, cases, "timestamp_ntz")

    def test_converts_timezone_aware_datetimes_to_utc(self, spark):
        aware_datetime = datetime(2024, 1, 30, 14, tzinfo=timezone(timedelta(hours=2)))
        assert evaluate_expression(
            spark, times.timestamp_literal(aware_datetime), [None]
        ) == [parse_time("30 12:00")]

    def test_age_rounds_half_away_from_zero(self, spark):
        cases = {
            parse_time("29 00:00"): 1.5,
            parse_time("30 11:52:48.9"): 0.01,
            parse_time("30 11:52:49"): 0.0,
            parse_time("30 12:07:12"): -0.01,
        }
        assert_expression_results(
            spark,
            times.age_days("x", parse_time("30 12:00")),
            cases | {None: None},
            "timestamp_ntz",
        )

    def test_format_duration(self, spark):
        assert_expression_results(
            spark,
            times.format_duration("x"),
            {93784: "1d 2h 3m 4s", 0: "0d 0h 0m 0s", None: None},
            "bigint",
        )

    def test_period_boundaries(self, spark):
        noon = parse_time("30 12:00")
        hour = timedelta(hours=1)
        predicates = array(
            periods.within_lookback("x", hour, noon),
            periods.older_than("x", hour, noon),
            periods.same_period("x", "hour", parse_time("30 11:30")),
            periods.between("x", noon - hour, noon),
            periods.between("x", noon - hour, None, inclusive=False),
        )
        cases = {
            noon - hour: [False, False, True, True, False],
            noon: [True, False, False, True, True],
        }
        assert_expression_results(spark, predicates, cases, "timestamp_ntz")


class TestNumbers:
    def test_ratios_round_half_up(self, spark):
        assert_expression_results(
            spark,
            numbers.ratio("x", lit(200)),
            {29: 0.15, 201: 1.01, -29: -0.15, None: None},
            "bigint",
        )
        assert_expression_results(
            spark,
            numbers.format_percent(lit(1), "x"),
            {8: "13%", 3: "33%", 0: None},
            "bigint",
        )

    def test_format_decimal(self, spark):
        values = [Decimal("12.50"), Decimal("0.50"), Decimal("-0.20"), None]
        assert evaluate_expression(
            spark, numbers.format_decimal("x", "%"), values, "decimal(9,2)"
        ) == ["13%", "1%", "0%", "%"]
        padded = numbers.format_decimal("x", "%", places=2, width=7)
        assert evaluate_expression(spark, padded, values, "decimal(9,2)") == [
            "  12.50%",
            "    .50%",
            "   -.20%",
            "%",
        ]
        assert_expression_results(
            spark,
            numbers.format_decimal("x", "ms", width=8),
            {13: "      13ms", 1234567890: "1234567890ms"},
            "bigint",
        )


class TestText:
    def test_truncate_text_counts_unicode_characters(self, spark):
        assert_expression_results(
            spark,
            text.truncate_text("x", 4, "..."),
            {"🙂🙂🙂🙂": "🙂🙂🙂🙂", "🙂bcde": "🙂bc...", None: None},
        )

    def test_parses_hierarchy_paths(self, spark):
        assert_expression_results(
            spark,
            text.relative_path("x", "All Locations"),
            {"All Locations#EU#B1": "EU#B1", "All Locations": None},
        )
        assert_expression_results(
            spark, text.path_segment("x", 2), {"A#B#C": "B", "A": None}
        )
        assert_expression_results(
            spark,
            text.path_ancestors("x"),
            {"A#B#C": ["A", "A#B", "A#B#C"], "A##": ["A", "A#", "A##"], "": [""]},
        )

    def test_parses_failure_reasons(self, spark):
        assert_expression_results(
            spark,
            text.reason_code("x"),
            {"22040 Wrong": 22040, "007": 7, "1234567890 Long": None, " 5 x": None},
        )
        assert_expression_results(
            spark,
            text.reason_message("x"),
            {"22040  Wrong 1": "Wrong 1", "007": None, " No code": " No code"},
        )

    def test_to_csv_line(self, spark):
        fields = [["a", None, 'say "hi"', "x,y", "two\nlines", " b "], [None]]
        lines = evaluate_expression(
            spark, text.to_csv_line("x"), fields, "array<string>"
        )
        assert lines == ['a,,"say ""hi""","x,y","two\nlines", b ', '""']


class TestPatterns:
    def test_globs_are_anchored_only_at_the_end(self, spark):
        assert_expression_results(
            spark,
            patterns.matches_name("x", "lab?"),
            {"lab1": True, "mylab1": True, "lab12": False, "Lab1": False},
        )

    def test_regex_and_substring_matching(self, spark):
        assert_expression_results(
            spark,
            patterns.matches_name("x", "^(Lab|hq)-"),
            {"Lab-1": True, "my-hq-1": False, None: None},
        )
        assert_expression_results(
            spark,
            patterns.matches_device_name("x", "aP"),
            {"Roof-AP-1": True, "switch": False},
        )

    def test_globs_match_fnmatch_reference(self, spark):
        globs = [
            "*",
            "a*b",
            "?",
            "[a-c]",
            "[!a]b",
            "[]]",
            "[!]]",
            "[",
            "[!",
            "[[]",
            "[a&&b]",
            "a b",
            "#",
            "[a-]",
            "[!]",
        ]
        names = [
            "",
            "a",
            "ab",
            "bb",
            "a\nb",
            "b\n",
            "]",
            "[",
            "[!",
            "&",
            "a b",
            "#",
            "-",
            "[!]",
        ]
        expected = [
            [bool(re.search(fnmatch.translate(glob), name)) for glob in globs]
            for name in names
        ]
        assert (
            evaluate_expression(
                spark,
                array(*[patterns.matches_name("x", glob) for glob in globs]),
                names,
            )
            == expected
        )


def test_parse_json_strict_returns_null_for_malformed_json(spark):
    # These malformed bodies are synthetic test data.
    malformed_bodies = [
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}]',
        '{"a": 1}, 2',
        '{"a": "cut',
        "{'a': 1}",
        "<html>",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        to_json(parse_json_strict("x")),
        {' {"a": [1]}\n': '{"a":[1]}'} | dict.fromkeys(malformed_bodies),
    )


class TestDraws:
    def test_permutation_is_bijective_and_invertible(self, spark):
        permutation = FeistelPermutation(10, lit(5))
        pairs = collect_rows(
            spark.range(1024)
            .select(permutation.apply(col("id")).alias("to"))
            .select("to", permutation.invert(col("to")))
        )
        assert (
            sorted(permuted for permuted, _ in pairs)
            == [restored for _, restored in pairs]
            == list(range(1024))
        )
        assert sum(permuted == restored for permuted, restored in pairs) < 10

    def test_values_depend_on_seed_and_field_but_not_on_partitioning(self, spark):
        def generate_values(seed, field, num_partitions):
            return collect_rows(
                spark.range(0, 50, 1, num_partitions).select(
                    RowRandom(seed, col("id")).word(field, 3)
                )
            )

        assert generate_values(1, "a", 1) == generate_values(1, "a", 7)
        assert (
            generate_values(2, "a", 1)
            != generate_values(1, "a", 1)
            != generate_values(1, "b", 1)
        )
