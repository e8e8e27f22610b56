import re
from collections import Counter
from uuid import UUID

import pytest
from pyspark.sql.functions import lower

from portledger.plans.synthetic import addresses, jobs, records
from portledger.session import override_sql_conf
from portledger.sources.asset_csv import HEADER
from portledger.sources.registry import read_vendors
from tests import brute_force
from tests.support import (
    read_csv_records,
    read_json_lines,
    make_list_page,
    read_table_rows,
    make_responses_df,
    collect_rows,
    table,
    sort_rows,
)

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.leafNodeDefaultParallelism": "3",
    "spark.sql.shuffle.partitions": "5",
}


def is_roughly_uniform(counts: Counter, num_categories: int) -> bool:
    expected_count = counts.total() / num_categories
    return len(counts) == num_categories and all(
        abs(count - expected_count) < 5 * expected_count**0.5
        for count in counts.values()
    )


class TestAddresses:
    def test_macs_of_each_kind_are_unique_well_formed_and_uniform(
        self, spark, data_dir
    ):
        rows = collect_rows(jobs.generate_macs(spark, data_dir))
        endpoint_count = len(read_table_rows(data_dir, "endpoints_data"))
        for kind, pattern in {
            "any": "[0-9A-F]{12}",
            "local": "[0-9A-F][26AE][0-9A-F]{10}",
            "vendor": "A8B1C4[0-9A-F]{6}",
        }.items():
            macs = {n: mac for mac_kind, n, mac in rows if mac_kind == kind}
            assert (
                sorted(macs) == list(range(1, endpoint_count + 1))
                and len(set(macs.values())) == endpoint_count
            )
            assert all(re.fullmatch(pattern, mac) for mac in macs.values())
            assert all(
                is_roughly_uniform(Counter(mac[position] for mac in macs.values()), 16)
                for position in range(6, 12)
            )

    def test_output_depends_on_seed_not_partitioning(self, spark, small_dir):
        rows = collect_rows(jobs.generate_macs(spark, small_dir))
        with override_sql_conf(spark, ALTERNATE_PARTITIONING_CONF):
            assert collect_rows(jobs.generate_macs(spark, small_dir)) == rows
        assert not set(rows) & set(
            collect_rows(jobs.generate_macs(spark, small_dir, seed=2))
        )

    def test_count_is_capped_at_address_space_size(self, spark):
        address_space = addresses.AddressSpace(0xAABBCCDDEE, 40, 8)
        assert sorted(
            collect_rows(
                addresses.generate_addresses(spark, 999, 1, address_space), "mac"
            )
        ) == [(f"AABBCCDDEE{n:02X}",) for n in range(256)]
        with pytest.raises(ValueError):
            addresses.address_space_for_oui("A8:B1")

    def test_excludes_existing_addresses_generated_with_same_seed(self, spark):
        previous_df = addresses.generate_addresses(
            spark, 350, 1, addresses.UNIVERSAL_UNICAST
        ).where("n % 7 > 0")
        existing_df = previous_df.select(lower("mac").alias("mac_address")).union(
            table(spark, "m string", [("junk",), (None,)])
        )
        new_macs = set(
            collect_rows(
                addresses.generate_unused_addresses(existing_df, 100, 1), "mac"
            )
        )
        assert len(new_macs) == 100 and not new_macs & set(
            collect_rows(previous_df, "mac")
        )


class TestEndpoints:
    def test_default_group_is_unknown(self, spark, small_dir):
        endpoints_df = jobs.generate_endpoints(spark, small_dir, count=5)
        assert (
            collect_rows(endpoints_df, "group_name", "static_group_assignment")
            == [("Unknown", False)] * 5
        )

    def test_random_groups_are_uniform_and_match_exports(
        self, spark, data_dir, tmp_path
    ):
        endpoints = jobs.generate_grouped_endpoints(
            spark, data_dir, output=str(tmp_path)
        ).collect()
        groups = brute_force.get_listed_entries(
            read_table_rows(data_dir, "api_responses"), "endpointgroup"
        )
        min_id_by_group = {
            entry["name"]: entry["id"]
            for entry in sorted(groups, key=lambda entry: entry["id"], reverse=True)
        }

        assert (
            len({row["mac"] for row in endpoints})
            == len(endpoints)
            == len(read_table_rows(data_dir, "endpoints_data"))
        )
        assert all(
            re.fullmatch("([0-9A-F]{2}:){5}[0-9A-F]{2}", row["mac"])
            and row["name"] == row["mac"]
            for row in endpoints
        )
        assert is_roughly_uniform(
            Counter(row["group_name"] for row in endpoints), len(min_id_by_group)
        )
        assert all(
            row["static_group_assignment"] == (row["group_name"] != "Unknown")
            for row in endpoints
        )
        group_by_mac = {row["mac"]: row["group_name"] for row in endpoints}
        assert {
            record["MACAddress"]: record["IdentityGroup"]
            for record in read_csv_records(tmp_path / "csv")
        } == group_by_mac
        payloads = [
            body
            for document in read_json_lines(tmp_path / "json")
            for body in document.values()
        ]
        assert {body["mac"]: body["groupId"] for body in payloads} == {
            mac: min_id_by_group[name] for mac, name in group_by_mac.items()
        }

    @pytest.mark.parametrize(
        ("options", "entries", "expected"),
        [
            ({}, [("g1", "Unknown"), ("g2", "Phones")], ("Unknown", "g1", False)),
            ({"group": "Phones"}, [("g2", "Phones")], ("Phones", "g2", True)),
            ({"group": "random"}, [("g3", None)], ("Unknown", None, False)),
        ],
    )
    def test_assigns_same_group_to_all_endpoints(
        self, spark, options, entries, expected
    ):
        responses_df = make_responses_df(
            spark, [("endpointgroup", make_list_page(*entries))]
        )
        endpoints_df = records.build_new_endpoints(
            table(spark, "endpoints_data", []), responses_df, 2, 1, **options
        )
        assert (
            collect_rows(
                endpoints_df, "group_name", "group_id", "static_group_assignment"
            )
            == [expected] * 2
        )


def test_generated_users_get_first_available_usernames(spark, small_dir, tmp_path):
    users = (
        jobs.generate_users(spark, small_dir, count=20_000, output=f"{tmp_path}/out")
        .orderBy("n")
        .collect()
    )
    full_names = [(row["first_name"], row["last_name"]) for row in users]
    existing_usernames = [
        entry["name"]
        for entry in brute_force.get_listed_entries(
            read_table_rows(small_dir, "api_responses"), "internaluser"
        )
    ]
    assert [row["name"] for row in users] == brute_force.usernames(
        full_names, existing_usernames
    )
    assert any(row["name"].endswith("2") for row in users) and all(
        "".join(full_name).isalpha() for full_name in full_names
    )
    assert {
        document["InternalUser"]["email"]
        for document in read_json_lines(tmp_path / "out")
    } == {row["email"] for row in users}


class TestAssets:
    def test_records_are_unique_consistent_and_deterministic(
        self, spark, small_dir, tmp_path
    ):
        assets = jobs.generate_asset_records(
            spark, small_dir, count=5000, output=f"{tmp_path}/out"
        ).collect()
        vendor_ouis = {
            oui for (oui,) in collect_rows(read_vendors(spark, small_dir), "oui")
        }
        family_by_os = {
            (name, version): family for family, name, version in records.SYSTEMS
        }

        assert all(
            len({row[column] for row in assets}) == 5000
            for column in ("inventory_id", "mac", "owner_email")
        )
        for row in assets:
            needs_ipsk = row["network_type"] == "wireless" and family_by_os[
                row["os"], row["os_version"]
            ] in ("RHEL", "Linux")
            assert (row["ipsk"] is not None) == needs_ipsk
            assert (
                row["mac"].replace(":", "")[:6] in vendor_ouis
                and UUID(row["inventory_id"]).version == 4
            )
            assert row["created"] <= row["updated"] <= "2024-01-30T23:59:59"
            assert 1 <= int(row["building"]) <= records.SITES[row["site"]]
        assert list(read_csv_records(tmp_path / "out")[0]) == HEADER
        with override_sql_conf(spark, ALTERNATE_PARTITIONING_CONF):
            assert sort_rows(
                jobs.generate_asset_records(spark, small_dir, count=5000).collect()
            ) == sort_rows(assets)

    def test_exports_narrow_schema_as_json(self, spark, small_dir, tmp_path):
        jobs.generate_asset_records(
            spark, small_dir, narrow=True, file_format="json", output=f"{tmp_path}/out"
        )
        documents = read_json_lines(tmp_path / "out")
        assert len(documents) == len(read_table_rows(small_dir, "asset_csv_lines"))
        assert list(documents[0]) == [
            "MAC",
            "Hardware-Type",
            "iPSK",
            "Operational-Status",
            "Created",
            "Updated",
        ]
