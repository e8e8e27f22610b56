import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from portledger.operators import graphs, joins, ranking, shaping, subqueries
from portledger.operators.aggregates import aggregate_counts_with_median
from portledger.operators.joins import as_of_join, lookup_join
from portledger.operators.ordered import build_ordered_groups
from portledger.operators.usernames import assign_usernames
from portledger.session import override_sql_conf
from tests import brute_force
from tests.support import parse_time, collect_rows, table, sort_rows


def random_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", None, f"key{rng.randrange(200)}"])


def measure_max_task_share(spark, df) -> float:
    with override_sql_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        )
    return max(partition_counts.values()) / partition_counts.total()


class TestOrderedGroups:
    @pytest.fixture
    def readings(self):
        rng = random.Random(1)
        return [
            (random_skewed_key(rng), step, rng.choice([None] * 60 + [step]))
            for step in rng.sample(range(9999), 4000)
        ]

    @pytest.mark.parametrize(
        ("keys", "descending"), [(["key"], False), (["key"], True), ([], False)]
    )
    def test_matches_sequential_reference(self, spark, readings, keys, descending):
        groups = build_ordered_groups(
            table(spark, "key string, step int, value int", readings),
            keys,
            ["step"],
            descending,
        )
        groups = groups.running_sum("total", col("value")).previous(
            "before", col("value")
        )
        result_df = groups.greatest_before("peak", col("value") % 97).result()

        expected = []
        totals = defaultdict(int)
        last_values = {}
        max_values = {}
        for key, step, value in sorted(
            readings, key=lambda row: row[1], reverse=descending
        ):
            group = key if keys else "all"
            totals[group] += value or 0
            expected.append(
                (
                    key,
                    step,
                    value,
                    totals[group],
                    last_values.get(group),
                    max_values.get(group),
                )
            )
            if value is not None:
                last_values[group], max_values[group] = value, max(
                    max_values.get(group, 0), value % 97
                )
        assert sort_rows(result_df.collect()) == sort_rows(expected)

    def test_distributes_skewed_group_across_tasks(self, spark, readings):
        numbered_groups = build_ordered_groups(
            table(spark, "key string, step int, value int", readings), ["key"], ["step"]
        ).number("n")
        assert measure_max_task_share(spark, numbered_groups.result()) < 0.3

    @pytest.mark.parametrize("copies", [2, 2000])
    def test_preserves_duplicate_rows(self, spark, readings, copies):
        df = table(
            spark, "key string, step int, value int", readings + readings[:1] * copies
        )
        numbered_df = build_ordered_groups(df, ["key"], ["step"]).number("n").result()
        assert (
            numbered_df.select("key", "n").distinct().count() == len(readings) + copies
        )

    def test_unskewed_groups_use_one_shuffle_and_no_join(self, spark):
        df = spark.range(5000).select((col("id") % 2500).alias("key"), "id")
        plan = (
            build_ordered_groups(df, ["key"], ["id"])
            .number("n")
            .result()
            ._jdf.queryExecution()
            .simpleString()
        )
        assert plan.count("Exchange") == 1 and "Join" not in plan


class TestLookupJoin:
    @pytest.fixture
    def rows(self, spark):
        key = when(col("id") % 2 == 0, 0).when(col("id") % 5 > 1, col("id"))
        return spark.range(0, 4000, 1, 16).select("id", key.alias("key"))

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, spark, rows, no_broadcast, how):
        lookup_df = table(
            spark,
            "key int, name string",
            [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (-1, "e")],
        )
        assert sort_rows(
            lookup_join(rows, lookup_df, "key", how).collect()
        ) == sort_rows(rows.join(lookup_df, "key", how).collect())

    def test_distributes_hot_and_null_keys_across_tasks(
        self, spark, rows, no_broadcast
    ):
        assert (
            measure_max_task_share(
                spark,
                lookup_join(
                    rows, spark.range(99).select(col("id").alias("key"), lit(1)), "key"
                ),
            )
            < 0.3
        )

    def test_broadcasts_only_small_lookup_tables(self, spark, rows):
        def get_query_plan(lookup_row_count):
            return (
                lookup_join(rows, spark.range(lookup_row_count).toDF("key"), "key")
                ._jdf.queryExecution()
                .simpleString()
            )

        assert "SortMergeJoin" not in get_query_plan(
            100
        ) and "SortMergeJoin" in get_query_plan(10**10)

    def test_rejects_join_types_that_would_duplicate_lookup_rows(self, rows):
        with pytest.raises(ValueError):
            lookup_join(rows, rows, "key", "full")


@pytest.mark.parametrize(("words", "most_suspects"), [(joins.SIEVE_WORDS, 6), (1, 100)])
def test_candidate_split_preserves_rows_and_has_no_false_negatives_on_hash_collisions(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    values = [(value,) for value in [*range(-500, 500), 7, None, None]]
    df = table(spark, "key int", values)
    keys_df = table(spark, "key bigint", [(7,), (-3,), (None,), (2**40,)])
    for split_dfs in (
        joins.split_by_candidate_keys(df, keys_df),
        joins.split_by_candidate_duplicates(df, "key", keys_df.where("key != 7")),
    ):
        candidates, non_candidates = map(collect_rows, split_dfs)
        assert (
            Counter(candidates + non_candidates) == Counter(values)
            and len(candidates) <= most_suspects
        )
        assert not {(7,), (-3,), (None,)}.intersection(non_candidates)


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(2)
    tolerance = timedelta(minutes=3)

    def generate_rows(count):
        return [
            (
                random_skewed_key(rng),
                parse_time("01 00:00") + timedelta(minutes=rng.randrange(900)),
                n,
            )
            for n in range(count)
        ]

    rows = generate_rows(600)
    events = generate_rows(900)
    joined_df = as_of_join(
        table(spark, "key string, time timestamp_ntz, n bigint", rows),
        table(
            spark,
            "key string, event_time timestamp_ntz, event bigint",
            events + events[:50],
        ),
        *("key", "time", "event_time", "event", tolerance),
    )

    def find_latest_event(key, time):
        matches = [
            event[1:]
            for event in events
            if key and event[0] == key and time - tolerance <= event[1] <= time
        ]
        return max(matches, default=(None, None))

    assert sort_rows(joined_df.collect()) == sort_rows(
        (*row, *find_latest_event(*row[:2])) for row in rows
    )


class TestRanking:
    ROWS = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 5, "x"),
        ("b", 5, "x"),
        (None, 7, "no key"),
        ("c", None, "no time"),
    ]

    @pytest.fixture
    def rows(self, spark):
        return table(spark, "key string, time int, note string", self.ROWS)

    def test_latest_per_key_takes_all_columns_from_same_row(self, rows):
        expected = [
            ("a", 2, None),
            ("b", 5, "x"),
            (None, 7, "no key"),
            ("c", None, "no time"),
        ]
        assert sort_rows(
            ranking.get_latest_per_key(rows, ["key"], ["time"]).collect()
        ) == sort_rows(expected)

    def test_latest_with_ties_keeps_ties_and_drops_nulls(self, rows):
        assert (
            sort_rows(ranking.get_latest_with_ties(rows, ["key"], "time").collect())
            == self.ROWS[1:4]
        )

    def test_returns_first_row_per_new_key(self, spark, rows):
        existing_df = table(spark, "key string", [("b",), ("b",), (None,)])
        new_df = ranking.get_first_per_new_key(
            rows.dropna(subset="key"), existing_df, "key", ["time"]
        )
        assert sort_rows(new_df.collect()) == [("a", 1, "old"), ("c", None, "no time")]

    def test_pagination_is_consistent_across_small_and_large_offsets(self, spark):
        values = [number // 3 for number in range(1500)] + [300] * 500
        df = table(spark, "value int", [(value,) for value in values])
        pages = [
            ranking.paginate(df, ["value"], 900, offset, descending=True)
            for offset in (0, 900, 1800)
        ]
        paginated_rows = sorted(
            pair for page in pages for pair in collect_rows(page, "position", "value")
        )
        assert paginated_rows == list(enumerate(sorted(values, reverse=True), 1))

    def test_top_percent_rounds_up_and_keeps_ties(self, spark):
        df = table(
            spark, "value int", [(value,) for value in [9, 8, 8, 7, None, *[1] * 17]]
        )
        assert sorted(
            collect_rows(ranking.get_top_n_with_ties(df, "value", percent=5))
        ) == [(8, 2), (8, 2), (9, 1)]
        with pytest.raises(ValueError):
            ranking.get_top_n_with_ties(df, "value", count=1, percent=5)


def test_median_matches_python_reference(spark):
    rng = random.Random(3)
    groups = {
        f"g{size}": [rng.randrange(12) for _ in range(size)] for size in range(25)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = aggregate_counts_with_median(
        table(spark, "key string, value int", rows),
        ["key"],
        "value",
        [F.count("*").alias("n")],
    )
    expected = [
        (
            key,
            len(values) + 1,
            int(statistics.median(values) + 0.5) if values else None,
            max(values, default=None),
        )
        for key, values in groups.items()
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


class TestGraphs:
    @pytest.mark.parametrize("max_hops", [None, 7, 8])
    def test_resolve_chains_matches_brute_force_traversal(self, spark, max_hops):
        links = {node: node + 1 for node in range(20)} | {
            30: 30,
            31: 32,
            32: 33,
            33: 31,
            34: 31,
            40: 5,
            41: 99,
        }
        chain_ends = {node: brute_force.follow(links, node) for node in links}
        expected = [
            (node, *(end if (end[1] or 0) <= (max_hops or 99) else (None, None)))
            for node, end in chain_ends.items()
        ]
        chains_df = graphs.resolve_chains(
            table(spark, "node int, next int", list(links.items())), max_hops
        )
        assert sort_rows(chains_df.collect()) == sort_rows(expected)

    def test_connected_components_match_brute_force(self, spark):
        rng = random.Random(4)
        path_edges = [(n, n + 1) for n in range(40)]
        star_edges = [(100, n) for n in range(101, 150)]
        edges = (
            path_edges
            + star_edges
            + [(rng.randrange(200, 280), rng.randrange(280, 360)) for _ in range(60)]
            + path_edges[:3]
        )
        components_df = graphs.connected_components(
            table(spark, "a int, b int", [*edges, (999, 999)])
        )
        nodes_by_component = defaultdict(set)
        for node, component in components_df.collect():
            nodes_by_component[component].add(node)
        assert set(
            map(frozenset, nodes_by_component.values())
        ) == brute_force.connected_components(edges)


class TestUsernames:
    def assign(self, spark, people, existing_usernames):
        people_df = table(
            spark,
            "n int, first_name string, last_name string",
            [(n, *name) for n, name in enumerate(people)],
        )
        assigned_df = assign_usernames(
            people_df,
            "n",
            table(spark, "name string", [(name,) for name in existing_usernames]),
        )
        return [name for _, name in sorted(collect_rows(assigned_df, "n", "username"))]

    def test_only_usernames_in_suffix_sequence_cause_collisions(self, spark):
        people = [
            ("Jo", "Doe"),
            ("Jan", "Doe"),
            ("J", "DOE"),
            ("Éva", "D'Or de la Mer"),
        ]
        existing_usernames = [
            "jdoe2",
            "jdoe2",
            "jdoe1",
            "jdoe03",
            "JDOE",
            "jdoe4x",
            "jdoe" + "9" * 30,
            None,
        ]
        assert self.assign(spark, people, existing_usernames) == [
            "jdoe",
            "jdoe3",
            "jdoe4",
            "éd'or de ",
        ]

    def test_matches_brute_force_with_many_collisions(self, spark):
        rng = random.Random(5)
        people = [
            ("A", rng.choice(["Common", "Common", "Rare", "Other"])) for _ in range(900)
        ]
        existing_usernames = [
            "acommon",
            *[f"acommon{suffix}" for suffix in rng.sample(range(2, 900), 400)],
        ]
        assert self.assign(spark, people, existing_usernames) == brute_force.usernames(
            people, existing_usernames
        )


@pytest.mark.parametrize("values", [[], [2], [2, 4], [2, None]], ids=str)
def test_quantified_comparisons_match_duckdb(spark, values):
    numbers = [1, 2, 3, 4, 5, None]
    df, subquery_df = (
        table(spark, "x int", [(value,) for value in column])
        for column in (numbers, values)
    )
    result_dfs, expected = [], []
    for quantifier, filter_fn in (
        ("ANY", subqueries.where_any),
        ("ALL", subqueries.where_all),
    ):
        for comparison in ("=", "!=", "<", ">="):
            case = f"{comparison} {quantifier}"
            result_dfs.append(
                filter_fn(df, "x", comparison, subquery_df).withColumn(
                    "case", lit(case)
                )
            )
            sql = f"SELECT x, '{case}' FROM unnest($1::INT[]) t(x) WHERE x {case} (SELECT unnest($2::INT[]))"
            expected += duckdb.execute(sql, [numbers, values]).fetchall()
    assert sort_rows(shaping.union_by_name(result_dfs).collect()) == sort_rows(expected)


class TestShaping:
    @pytest.fixture
    def rows(self, spark):
        return table(
            spark,
            "id int, group_id string, `a.b` string",
            [(2, "é🙂 ", None), (None, "x", None), (1, None, None)],
        )

    def test_projection_matches_column_names_exactly(self, rows):
        assert shaping.project_columns(
            rows, hide=["id"], rename={"a.b": "c"}
        ).columns == ["group_id", "c"]
        assert shaping.project_columns(rows, show=["a.b", "id"]).columns == [
            "a.b",
            "id",
        ]

    @pytest.mark.parametrize(
        "choice",
        [{"show": ["id"], "hide": ["a.b"]}, {"show": ["ID"]}, {"hide": "group_id"}],
    )
    def test_rejects_invalid_column_selection(self, rows, choice):
        with pytest.raises((ValueError, TypeError)):
            shaping.project_columns(rows, **choice)

    def test_nulls_sort_last_ascending_and_first_descending(self, rows):
        assert collect_rows(rows.orderBy(*shaping.parse_sort_keys(["id"])), "id") == [
            (1,),
            (2,),
            (None,),
        ]
        assert collect_rows(
            rows.orderBy(*shaping.parse_sort_keys(["id desc"])), "id"
        ) == [(None,), (2,), (1,)]

    def test_union_by_name_keeps_duplicates_and_all_columns(self, spark):
        union_df = shaping.union_by_name(
            [
                table(spark, "a int, b int", [(1, 2), (1, 2)]),
                table(spark, "c int, a int", [(3, 4)]),
            ]
        )
        assert (union_df.columns, collect_rows(union_df)) == (
            ["a", "b", "c"],
            [(1, 2, None), (1, 2, None), (4, None, 3)],
        )

    def test_max_string_lengths(self, rows):
        assert collect_rows(shaping.get_max_string_lengths(rows)) == [
            ("group_id", 3),
            ("a.b", None),
        ]
        assert collect_rows(shaping.get_max_string_lengths(rows.select("id"))) == []
