import json

import pytest

from portledger.plans.inventory import cloud, record_files, usage
from portledger.plans.inventory.cloud import DeviceFilter
from tests import brute_force
from tests.support import (
    read_csv_records,
    read_json_lines,
    make_log_df,
    list_part_files,
    make_responses_df,
    collect_rows,
    sort_rows,
)

# All responses, including the malformed and failed ones, are synthetic test data.
RESPONSE_SHAPES = [
    (
        "array",
        [
            {"id": "1", "link": {}},
            3,
            '{"id": "text"}',
            None,
            [{"id": "nested"}],
            {},
            {"z": None, "A": [1.5]},
        ],
    ),
    (
        "page",
        {
            "SearchResult": {
                "resources": [{"id": "2", "name": "é", "deep": {"link": "stays"}}]
            },
            "response": [{}],
        },
    ),
    ("page", {"SearchResult": {"resources": []}}),
    ("page", {"SearchResult": {"total": 0}}),
    ("response", {"version": "1", "response": [{"id": "3"}]}),
    ("detail", {"Device": {"id": "4", "name": None}}),
    ("bare", {"only": "text"}),
    ("bare", {"response": {"id": "5"}, "id": "6"}),
    ("scalar", "42"),
    ("cut", '[{"id": "7"}, {"id"'),
    ("refused", {"id": "8"}, 401),
    ("silent", None, None),
]


def assert_records_match(result_df, responses: list[dict]) -> None:
    expected = {
        (response["response_id"], position): (
            response["resource"],
            record.get("id"),
            record.get("name"),
            sorted(record),
            record,
        )
        for response, body in brute_force.documents(responses)
        for position, record in enumerate(brute_force.records(body), 1)
    }
    rows = collect_rows(result_df)
    assert len(rows) == len(expected)
    assert {row[:2]: (*row[2:-1], json.loads(row[-1])) for row in rows} == expected


class TestJsonExport:

    def test_handles_all_response_shapes_and_failure_types(self, spark, tmp_path):
        responses_df = make_responses_df(spark, RESPONSE_SHAPES)
        assert_records_match(
            record_files.export_json(responses_df, str(tmp_path)),
            [row.asDict() for row in responses_df.collect()],
        )
        assert read_json_lines(tmp_path / "records/resource=detail") == [
            {"id": "4", "name": None}
        ]
        problems = {
            row["resource"]: row["problem"]
            for row in read_csv_records(tmp_path / "problems")
        }
        assert problems == {
            "cut": "unreadable body",
            "refused": "failed call",
            "silent": "failed call",
        }

    def test_exports_single_resource_without_ids(self, spark, tmp_path):
        record_files.export_json(
            make_responses_df(spark, RESPONSE_SHAPES),
            str(tmp_path),
            "detail",
            drop_ids=True,
        )
        assert [
            read_json_lines(partition_dir)
            for partition_dir in tmp_path.glob("records/resource=*")
        ] == [[{"name": None}]]


class TestCsvExport:
    UNEVEN = [
        (
            "r",
            [
                {"name": 'a,"b"', "id": 1, "link": {}},
                "skipped",
                {"ID": None, "tags": ["x", {"y": True}]},
                {},
            ],
        ),
        ("r", {"One": {"zone": "two\nlines", "id": 2}}),
        ("other", [{"n": number} for number in range(50)]),
    ]

    def test_header_is_union_of_keys_in_first_seen_order(self, spark, tmp_path):
        fields_df = record_files.export_csv(
            make_responses_df(spark, self.UNEVEN), f"{tmp_path}/out"
        )
        assert sorted(
            collect_rows(
                fields_df.where("resource = 'r'"),
                "position",
                "field",
                "records",
                "filled",
            )
        ) == [
            (1, "name", 4, 1),
            (2, "id", 4, 2),
            (3, "ID", 4, 0),
            (4, "tags", 4, 1),
            (5, "zone", 4, 1),
        ]
        (file,) = list_part_files(tmp_path / "out/resource=r")
        assert file.read_text() == (
            'name,id,ID,tags,zone\n"a,""b""",1,,,\n,,,"[""x"",{""y"":true}]",\n,,,,\n,2,,,"two\nlines"\n'
        )

    def test_splits_large_resource_into_files_with_headers(self, spark, tmp_path):
        record_files.export_csv(
            make_responses_df(spark, self.UNEVEN),
            f"{tmp_path}/out",
            hide=["id", "tag"],
            records_per_file=20,
        )
        assert len(list_part_files(tmp_path / "out/resource=other")) == 3
        assert sorted(
            int(record["n"])
            for record in read_csv_records(tmp_path / "out/resource=other")
        ) == list(range(50))
        assert list(read_csv_records(tmp_path / "out/resource=r")[0]) == [
            "name",
            "ID",
            "tags",
            "zone",
        ]

    def test_show_selects_columns_and_conflicts_with_hide(self, spark, tmp_path):
        fields_df = record_files.export_csv(
            make_responses_df(spark, self.UNEVEN), f"{tmp_path}/out", show=["id"]
        )
        assert collect_rows(fields_df) == [("r", "id", 1, 4, 2)]
        with pytest.raises(ValueError, match="not both"):
            record_files.export_csv(
                make_responses_df(spark, self.UNEVEN),
                f"{tmp_path}/both",
                show=["id"],
                hide=["name"],
            )


class TestCloud:
    @pytest.fixture
    def inventory(self, spark):
        def make_device(serial, name, product_type, network_id="n1"):
            return {
                "serial": f"AAAA-BBBB-{serial}",
                "name": name,
                "productType": product_type,
                "networkId": network_id,
            }

        networks = [
            ("n1", "100001", "old name"),
            ("n1", "100001", "biolab-1"),
            ("n2", "100002", "lab"),
        ]
        devices = [
            make_device("0001", "Roof-AP", "wireless"),
            make_device("0002", None, "camera"),
            make_device("0003", "ap", "wireless", "n2"),
        ]
        return make_responses_df(
            spark,
            [
                (
                    "organizations",
                    [
                        {"id": "100001", "name": "North Ltd"},
                        {"id": "100002", "name": "South Ltd"},
                    ],
                ),
                (
                    "networks",
                    [
                        dict(zip(("id", "organizationId", "name"), network))
                        for network in networks
                    ],
                ),
                ("devices", devices),
            ],
        )

    @pytest.mark.parametrize("organization", ["North*", "100001"])
    def test_searches_networks_within_organization(self, inventory, organization):
        networks_df = cloud.search_networks(
            inventory, organization, ["lab*", "^lab", "old*"]
        )
        assert collect_rows(networks_df, "pattern", "name", "tags", "organization") == [
            ("lab*", "biolab-1", None, "North Ltd")
        ]

    @pytest.mark.parametrize("organization", ["*Ltd", "East*", "1000011"])
    def test_requires_exactly_one_matching_organization(self, inventory, organization):
        with pytest.raises(ValueError, match="exactly one"):
            cloud.search_networks(inventory, organization, ["*"])

    def test_applies_all_filters_and_ignores_invalid_values(self, inventory, caplog):
        searches = {
            "both": DeviceFilter(name="ap", types=["wireless", "camera", "toaster"]),
            "listed": DeviceFilter(serials=["AAAA-BBBB-0002", "0001"]),
            "no such network": DeviceFilter(network="attic*"),
        }
        matches = collect_rows(
            cloud.search_devices(inventory, "North*", searches), "search", "serial"
        )
        assert sort_rows(matches) == [
            ("both", "AAAA-BBBB-0001"),
            ("listed", "AAAA-BBBB-0002"),
        ]
        assert "'toaster'" in caplog.text and "'0001'" in caplog.text


class TestSenderDevices:
    def test_uses_longest_prefix_match(self, spark):
        subnets = {
            "all": ("0.0.0.0", 0),
            "b": ("10.1.2.9", 24),
            "a": ("10.1.2.0", 24),
            "one": ("10.1.2.3", 32),
        }
        subnets |= {"padded": ("010.1.2.4", 32), "too long": ("10.1.2.4", 33)}
        responses = [
            (
                "networkdevice",
                {
                    "NetworkDevice": {
                        "id": device_id,
                        "NetworkDeviceIPList": [{"ipaddress": ip, "mask": mask}],
                    }
                },
            )
            for device_id, (ip, mask) in subnets.items()
        ]
        expected = {
            "10.1.2.3": "one",
            "10.1.2.4": "a",
            "255.1.2.3": "all",
            "10.1.2.03": None,
            "switch": None,
        }
        senders_df = make_log_df(
            spark,
            "radius_accounting",
            [{"nas_ip_address": address} for address in [*expected, None]],
        )
        matched_df = usage.match_senders_to_devices(
            make_responses_df(spark, responses),
            senders_df,
            senders_df.union(senders_df),
        )
        assert (
            dict(
                collect_rows(
                    matched_df.where("messages = 2"), "nas_ip_address", "device_id"
                )
            )
            == expected
        )
