"""Edge-case variants of the sample tables: dirty (with nulls, duplicates and skewed keys) or empty.

The data quality issues are synthetic and injected for testing.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from portledger.sources.schemas import SCHEMAS

LOG_KEYS = ("id", "timestamp")
NON_NULL_COLUMNS = {
    "radius_accounting": LOG_KEYS,
    "radius_authentications": LOG_KEYS,
    "profiled_endpoints_summary": LOG_KEYS,
    "posture_assessments": LOG_KEYS,
    "admin_audit_log": (*LOG_KEYS, "source_view"),
    "system_summary": ("node_name", "timestamp"),
    "endpoints_data": ("mac_address", "id", "create_time"),
    "web_fetches": ("fetch_id", "fetched_at", "url"),
    "logical_profiles": ("logical_profile",),
    "pages": ("page_id",),
}
TABLES_ALLOWING_DUPLICATES = (
    *(name for name, keys in NON_NULL_COLUMNS.items() if "timestamp" in keys),
    "logical_profiles",
)
SKEWED_COLUMNS = (
    "acct_session_id",
    "calling_station_id",
    "username",
    "device_name",
    "endpoint_id",
    "endpoint_mac_address",
    "endpoint_policy",
    "admin_name",
    "redir",
)


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables, injecting key skew (a third of rows), 5% nulls and duplicates (one row heavily repeated)."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        rows = source_table.to_pylist()
        if NON_NULL_COLUMNS.get(name, ())[:2] == LOG_KEYS:
            rows = list({row["id"]: row for row in rows}.values())
        for column in source_table.column_names if name in NON_NULL_COLUMNS else ():
            hot_key = next((row[column] for row in rows if row[column]), None)
            for row in rows:
                if column in SKEWED_COLUMNS and rng.random() < 1 / 3:
                    row[column] = hot_key
                if column not in NON_NULL_COLUMNS[name] and rng.random() < 0.05:
                    row[column] = None
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 3
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{name}.parquet",
        )


def write_empty_copy(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of each table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
