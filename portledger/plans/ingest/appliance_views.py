"""Transform the appliance's separate audit and posture views into the two log tables used by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from portledger.operators.joins import lookup_join
from portledger.plans.audit.activity import API_CALLS
from portledger.sources.retained_log import RetainedLog
from portledger.sources.schemas import SCHEMAS, conform_to_schema
from portledger.sources.stored_table import StoredTable
from portledger.workspace import materialize

# Source-to-target column mappings for the two views whose column names differ from the log tables.
API_CALL_COLUMN_MAPPING = {
    "logged_at": "timestamp",
    "server": "node_name",
    "administrator": "admin_name",
    "client_ip": "ip_address",
}
CONDITION_COLUMN_MAPPING = {
    "logged_at": "timestamp",
    "endpoint_id": "endpoint_mac_address",
}

_ASSESSMENT_KEYS = ("timestamp", "endpoint_mac_address", "session_id", "posture_status")


def to_audit_records(view: str, extract: DataFrame) -> DataFrame:
    """Conform an extract of one audit view to the `admin_audit_log` schema.

    Only configuration changes have a source id. Other rows get a negative surrogate id hashed from their content,
    so it is stable across extracts.
    """
    schema = SCHEMAS["admin_audit_log"]
    renamed_df = conform_to_schema(extract, None).withColumnsRenamed(
        API_CALL_COLUMN_MAPPING if view == API_CALLS else {}
    )
    audit_df = conform_to_schema(
        renamed_df.withColumn("source_view", lit(view)), schema
    ).select(StructType.fromDDL(schema).names)
    surrogate_id = xxhash64("timestamp", to_json(struct("*"))).bitwiseOR(-(2**63))
    return audit_df.withColumn("id", coalesce("id", surrogate_id))


def load_posture(
    log: RetainedLog, by_endpoint: DataFrame, by_condition: DataFrame
) -> None:
    """Load extracts of the two posture views into `log` as deduplicated assessments with nested, distinct conditions.

    Conditions have no id, so they are joined to assessments on a null-safe key of timestamp, MAC, session and status.
    The views are extracted separately, so either may lag the other. Conditions are therefore persisted alongside the
    log and backfilled into the existing assessments for the days that an extract covers.
    """
    schema = SCHEMAS["posture_assessments"]
    condition_fields = StructType.fromDDL(schema)[
        "conditions"
    ].dataType.elementType.names
    join_key = struct(*_ASSESSMENT_KEYS).alias("assessment")
    flat_schema = ", ".join(
        [schema, *(f"{field} string" for field in condition_fields)]
    )
    flat_df = conform_to_schema(
        conform_to_schema(by_condition, None).withColumnsRenamed(
            CONDITION_COLUMN_MAPPING
        ),
        flat_schema,
    )
    incoming_df = flat_df.select(
        "timestamp", join_key, struct(*condition_fields).alias("condition")
    )
    conditions_table = StoredTable(
        by_condition.sparkSession, f"{log.path}/conditions", partition_by="timestamp"
    )
    conditions_table.append(
        incoming_df.subtract(conditions_table.read_near(incoming_df))
        if conditions_table.exists()
        else incoming_df.distinct()
    )

    def join_conditions(assessments: DataFrame) -> DataFrame:
        distinct_conditions = sort_array(collect_set("condition")).alias("nested")
        nested_df = (
            conditions_table.read_near(assessments)
            .groupBy("assessment")
            .agg(distinct_conditions)
        )
        joined_df = lookup_join(
            assessments.select("*", join_key), nested_df, "assessment"
        )
        return joined_df.select(
            *assessments.columns, coalesce("nested", array()).alias("nested")
        )

    def replace_conditions(assessments: DataFrame) -> DataFrame:
        return assessments.withColumn("conditions", col("nested")).drop("nested")

    for tier in log.tiers().values():
        tier.replace(
            replace_conditions(
                join_conditions(tier.read_near(incoming_df)).where(
                    "NOT nested <=> conditions"
                )
            )
        )
    log.load(
        materialize(
            replace_conditions(join_conditions(conform_to_schema(by_endpoint, schema)))
        )
    )
