"""Tests for endpoint attribute extraction. All probe data and attributes, including corrupt ones, are synthetic."""

import json
import random

from portledger.plans.endpoints import jobs
from portledger.plans.endpoints.attributes import extract_attributes
from tests.support import read_table_rows, collect_rows, table, sort_rows

CUSTOM_ATTRIBUTE_PAYLOADS = [
    r'{"Desk": " 4\né ", "desk": "", "n": 1.5, "yes": true, "none": null, "list": ["a"], "map": {"a": "b"}}',
    '{"twice": "first", "twice": "last", "": "unnamed", "then": "text", "then": 2}',
    '{"a": "b"} trailing',
    '{"a": "b"',
    "{'a': 'b'}",
    '[{"a": "b"}]',
    r'"{\"a\": \"b\"}"',
    "{}",
    "",
    None,
]


def decode_or_none(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None


def compute_expected_attributes(endpoints: list[dict]) -> list[tuple]:
    attributes = {}
    for endpoint in endpoints:
        for name, separator, value in (
            pair.partition(b"=") for pair in (endpoint["probe_data"] or b"").split(b";")
        ):
            if separator and decode_or_none(name):
                text = decode_or_none(value)
                value_and_hex_flag = (
                    (value.hex().upper(), True) if text is None else (text, False)
                )
                attributes[endpoint["mac_address"], "probe", name.decode()] = (
                    value_and_hex_flag
                )
        try:
            custom_attributes = json.loads(endpoint["custom_attributes"] or "")
        except ValueError:
            continue
        for name, value in (
            custom_attributes.items() if isinstance(custom_attributes, dict) else ()
        ):
            attributes[endpoint["mac_address"], "custom", name] = (
                value if isinstance(value, str) else None,
                False,
            )
    return sort_rows(
        key + value_and_hex_flag for key, value_and_hex_flag in attributes.items()
    )


def test_extract_attributes_handles_arbitrary_bytes_and_malformed_json(spark):
    rng = random.Random(5)
    tokens = [b";", b";", b"=", b"=", b"a", b"A", b" ", b"\x00", "é🙂".encode()]
    tokens += [b"\xc3", b"\xff", b"\xed\xa0\x80", b"\x85"]
    probes = [
        None,
        b"",
        b"k=1;k=;K==",
        *(b"".join(rng.choices(tokens, k=30)) for _ in range(300)),
    ]
    rows = [
        {
            "mac_address": str(i),
            "probe_data": probe,
            "custom_attributes": CUSTOM_ATTRIBUTE_PAYLOADS[
                i % len(CUSTOM_ATTRIBUTE_PAYLOADS)
            ],
        }
        for i, probe in enumerate(probes)
    ]
    assert sort_rows(
        collect_rows(extract_attributes(table(spark, "endpoints_data", rows)))
    ) == compute_expected_attributes(rows)


def test_job_writes_attributes_for_sample_endpoints(spark, data_dir, tmp_path):
    jobs.endpoint_attributes(spark, data_dir, output=f"{tmp_path}/out")
    output_rows = sort_rows(collect_rows(spark.read.parquet(f"{tmp_path}/out")))
    assert output_rows == compute_expected_attributes(
        read_table_rows(data_dir, "endpoints_data")
    ) and any(row[-1] for row in output_rows)
