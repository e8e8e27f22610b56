import pytest

from portledger.plans.assets import jobs, provisioning, reconciliation
from portledger.plans.assets.asset_table import AssetTable
from portledger.sources.asset_csv import FIELDS, HEADER, parse_valid_asset_records
from portledger.sources.tables import read_table
from tests import brute_force
from tests.support import (
    read_csv_records,
    read_json_lines,
    make_list_page,
    make_log_df,
    read_table_rows,
    make_responses_df,
    collect_rows,
    table,
    write_table,
)


def make_csv_line(**fields: str) -> str:
    return ",".join(
        ({"inventory_id": "a", "updated": "2024-01-01T00:00:00"} | fields).get(name, "")
        for name in FIELDS
    )


def make_csv_lines_df(spark, name: str, lines: list[str], first_id: int = 0):
    return table(
        spark,
        "asset_csv_lines",
        [
            (first_id + line_no, name, line_no, text)
            for line_no, text in enumerate(lines, 1)
        ],
    )


def test_parsing_matches_python_csv_module(spark, data_dir):
    parsed_df = parse_valid_asset_records(
        read_table(spark, data_dir, "asset_csv_lines")
    ).orderBy("line_id")
    expected = brute_force.parse_asset_fields(
        read_table_rows(data_dir, "asset_csv_lines")
    )
    assert [
        [field or "" for field in row] for row in collect_rows(parsed_df, *FIELDS)
    ] == expected


def test_malformed_lines_are_rejected_with_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "# comment",
        ", ".join(HEADER),
        " \t",
        make_csv_line(
            description='  "27"" screen, spare " ', os_version="8.10", mac="AA\t"
        ),
        make_csv_line() + ",",
        make_csv_line()[:-1],
        make_csv_line(inventory_id=" "),
        make_csv_line(updated="2023-02-30T00:00:00"),
        make_csv_line(updated="2023-02-01 00:00:00"),
    ]
    asset_table = AssetTable(spark, str(tmp_path))
    asset_table.load(make_csv_lines_df(spark, "f", lines))
    assert collect_rows(
        asset_table.assets.read(), "description", "os_version", "mac", "name"
    ) == [('27" screen, spare', "8.10", "AA", None)]
    reasons = (
        ["not 24 fields"] * 2 + ["no Inventory-Id"] + ["no valid Updated time"] * 2
    )
    assert sorted(collect_rows(asset_table.rejected.read())) == [
        ("f", line_no, reason, lines[line_no - 1])
        for line_no, reason in enumerate(reasons, 5)
    ]


def test_load_handles_duplicate_out_of_order_and_interrupted_files(
    spark, tmp_path, stop_at_marker
):
    first_df = make_csv_lines_df(
        spark,
        "first",
        [
            make_csv_line(name="newest", updated="2024-02-01T00:00:00"),
            make_csv_line(inventory_id="b"),
            "bad",
        ],
    )
    second_df = make_csv_lines_df(
        spark,
        "second",
        [
            make_csv_line(name="stale"),
            make_csv_line(inventory_id="b", name="later line"),
        ],
        first_id=10,
    )
    with stop_at_marker("/assets/commits/"), pytest.raises(InterruptedError):
        AssetTable(spark, str(tmp_path)).load(second_df)
    asset_table = AssetTable(spark, str(tmp_path))
    asset_table.load(first_df)
    asset_table.load(first_df.union(second_df))
    assert sorted(
        collect_rows(asset_table.assets.read(), "inventory_id", "name", "lines")
    ) == [
        ("a", "newest", 2),
        ("b", "later line", 2),
    ]
    assert asset_table.assets.read().columns[: len(FIELDS)] == FIELDS
    assert asset_table.rejected.read().count() == 1


def test_import_files_contain_each_unregistered_mac_once(spark, tmp_path):
    lines = [
        make_csv_line(
            mac="0000.0000.000a",
            hardware_type="Printers",
            description='"Hall, 2nd floor"',
        ),
        make_csv_line(mac="00-00-00-00-00-0A", hardware_type="Later"),
        make_csv_line(mac="00000000000B"),
        make_csv_line(mac="00000000000C"),
        make_csv_line(mac="not an address"),
    ]
    unregistered_df = provisioning.find_unregistered_assets(
        parse_valid_asset_records(make_csv_lines_df(spark, "f", lines)),
        table(spark, "endpoints_data", [{"mac_address": "00:00:00:00:00:0c"}]),
        make_responses_df(
            spark,
            [("endpointgroup", make_list_page(("g2", "Printers"), ("g1", "Printers")))],
        ),
    )
    provisioning.write_endpoint_files(unregistered_df, str(tmp_path))

    mac_a = "00:00:00:00:00:0A"
    mac_b = "00:00:00:00:00:0B"
    expected = [
        [mac_a, "", "Printers", "Hall, 2nd floor", mac_a, "false", "true"],
        [mac_b, "", "Unknown", "", mac_b, "false", "false"],
    ]
    assert sorted(read_csv_records(tmp_path / "csv"), key=str) == [
        dict(zip(provisioning.IMPORT_HEADER, row)) for row in expected
    ]
    payloads = [
        body
        for document in read_json_lines(tmp_path / "json")
        for body in document.values()
    ]
    assert {
        body["mac"]: (body.get("groupId"), body["staticGroupAssignment"])
        for body in payloads
    } == {
        mac_a: ("g1", True),
        mac_b: (None, False),
    }


def test_owner_usernames_match_brute_force_assignment(spark, data_dir, tmp_path):
    api_responses = read_table_rows(data_dir, "api_responses")
    owner_names = dict.fromkeys(
        tuple(fields[9:11])
        for fields in brute_force.parse_asset_fields(
            read_table_rows(data_dir, "asset_csv_lines")
        )
    )
    valid_owners = [
        name
        for name in owner_names
        if all(name) and not any(map(str.isdigit, "".join(name)))
    ]
    usernames = brute_force.usernames(
        valid_owners,
        [
            entry["name"]
            for entry in brute_force.get_listed_entries(api_responses, "internaluser")
        ],
    )
    group_id = min(
        entry["id"]
        for entry in brute_force.get_listed_entries(api_responses, "identitygroup")
        if entry["name"] == "Employee"
    )

    accounts_df = jobs.user_accounts_from_owners(
        spark, data_dir, output=f"{tmp_path}/out"
    )
    assert sorted(collect_rows(accounts_df)) == sorted(
        (*owner, username, f"{username}@corp.example", group_id)
        for owner, username in zip(valid_owners, usernames)
    )
    assert sorted(
        document["InternalUser"]["name"]
        for document in read_json_lines(tmp_path / "out")
    ) == sorted(usernames)


def test_new_export_with_reused_file_name_updates_assets(spark, tmp_path):
    for asset_line in (
        make_csv_line(name="old", updated="2023-01-01T00:00:00"),
        make_csv_line(name="new"),
    ):
        lines = [
            (1, "assets.csv", 1, asset_line),
            (2, "assets.csv", 2, make_csv_line(inventory_id="b")),
        ]
        write_table(tmp_path, "asset_csv_lines", lines)
        assets_df = jobs.asset_csv_load(spark, str(tmp_path), output=f"{tmp_path}/out")
    assert sorted(collect_rows(assets_df, "inventory_id", "name", "lines")) == [
        ("a", "new", 2),
        ("b", None, 1),
    ]


def test_reconcile_assigns_first_matching_finding_per_mac(spark):
    assets = [
        ("1", "a", "Retired"),
        ("2", "a", "Retired"),
        ("3", "b", "Retired"),
        ("4", "c", "Retired"),
    ]
    assets += [("5", "e", "Issued"), ("5", "d", "Issued"), ("6", "x", "Issued")]
    lines = [
        make_csv_line(
            inventory_id=inventory_id, mac=digit * 12, operational_status=status
        )
        for inventory_id, digit, status in assets
    ]
    attempts = [
        ("AA:AA:AA:AA:AA:AA", "Pass"),
        ("bbbb.bbbb.bbbb", "Pass"),
        ("C" * 12, "Fail"),
        ("E" * 12, "Pass"),
    ]
    rows = [{"calling_station_id": mac, "passed": result} for mac, result in attempts]
    findings_df = reconciliation.reconcile(
        make_csv_lines_df(spark, "f", lines),
        table(spark, "endpoints_data", [{"mac_address": "DD_DD_DD_DD_DD_DD"}]),
        make_log_df(spark, "radius_authentications", rows),
    )
    assert [
        (mac[0], *rest)
        for mac, *rest in sorted(
            collect_rows(findings_df, "mac", "inventory_id", "finding")
        )
    ] == [
        ("A", "2", "shared_mac"),
        ("B", "3", "retired_in_use"),
        ("C", "4", "never_seen"),
        ("D", "5", "ok"),
        ("E", None, "no_asset"),
    ]
