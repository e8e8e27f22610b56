"""Declared schemas of the input tables. All times are UTC."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from portledger.functions import quoted_col
from portledger.functions.text import empty_as_null

SCHEMAS = {
    "radius_accounting": """
        id bigint, timestamp timestamp_ntz, node_name string, syslog_message_code int, acct_status_type string,
        acct_session_id string, audit_session_id string, calling_station_id string, username string,
        framed_ip_address string, nas_ip_address string, device_name string, nas_port_id string,
        service_type string, security_group string, event_timestamp bigint, acct_delay_time bigint,
        acct_session_time bigint, acct_input_octets bigint, acct_output_octets bigint, acct_input_packets bigint,
        acct_output_packets bigint, acct_terminate_cause string, response_time bigint
    """,
    "radius_authentications": """
        id bigint, timestamp timestamp_ntz, node_name string, syslog_message_code int, passed string, failed int,
        failure_reason string, username string, calling_station_id string, orig_calling_station_id string,
        audit_session_id string, framed_ip_address string, nas_ip_address string, device_name string,
        device_type string, location string, nas_port_id string, nas_port_type string, service_type string,
        policy_set_name string, access_service string, authentication_method string,
        authentication_protocol string, authorization_rule string, authorization_profiles string,
        security_group string, identity_store string, identity_group string, endpoint_profile string,
        posture_status string, response_time bigint
    """,
    "profiled_endpoints_summary": """
        id bigint, timestamp timestamp_ntz, endpoint_id string, endpoint_profile string, source string,
        host string, endpoint_action_name string, message_code int, identity_group string
    """,
    "posture_assessments": """
        id bigint, timestamp timestamp_ntz, node_name string, session_id string, username string,
        endpoint_mac_address string, ip_address string, system_name string, endpoint_operating_system string,
        posture_agent_version string, posture_status string, nad_location string,
        conditions array<struct<policy: string, policy_status: string, enforcement_name: string,
                                enforcement_type: string, condition_name: string, condition_status: string>>
    """,
    "admin_audit_log": """
        id bigint, timestamp timestamp_ntz, source_view string, node_name string, admin_name string,
        ip_address string, interface string, event string, admin_session string, event_details string,
        object_type string, object_name string, requested_operation string, modified_properties string,
        failure_flag string, http_method string, http_code int, http_status string, request_name string,
        response_duration bigint, error_message string
    """,
    "system_summary": """
        timestamp timestamp_ntz, node_name string, cpu_utilization decimal(9,2), cpu_count int,
        memory_utilization decimal(9,2), diskspace_root decimal(9,2), diskspace_boot decimal(9,2),
        diskspace_opt decimal(9,2), diskspace_storedconfig decimal(9,2), diskspace_tmp decimal(9,2),
        diskspace_runtime decimal(9,2)
    """,
    "endpoints_data": """
        mac_address string, id string, create_time timestamp_ntz, update_time timestamp_ntz, endpoint_ip string,
        hostname string, endpoint_policy string, matched_value int, static_assignment string,
        static_group_assignment string, identity_group_id string, portal_user string, profile_server string,
        custom_attributes string, probe_data binary, version string
    """,
    "api_responses": """
        response_id bigint, fetched_at timestamp_ntz, host string, resource string, path string, status int,
        body string
    """,
    "asset_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "web_fetches": """
        fetch_id bigint, fetched_at timestamp_ntz, url string, status int, redir string, content_type string,
        error string, html string
    """,
    "oui_registry_lines": "line_no bigint, line string",
    "logical_profiles": "logical_profile string, assigned_policies string, description string, system_type string",
    "pages": "page_id bigint, url string, html string",
}

# Tables with `id` and `timestamp` columns. Rows that share an id are duplicates of the same record.
LOG_TABLES = (
    "radius_accounting",
    "radius_authentications",
    "profiled_endpoints_summary",
    "posture_assessments",
    "admin_audit_log",
)
# The session id column of each log. The last two match the accounting log's `audit_session_id`.
SESSION_COLUMNS = {
    "radius_accounting": "acct_session_id",
    "radius_authentications": "audit_session_id",
    "posture_assessments": "session_id",
}
# All tables except the web crawl describe a single deployment and are exposed as named views.
DEPLOYMENT_TABLES = tuple(name for name in SCHEMAS if name != "pages")


def conform_to_schema(
    df: DataFrame, schema: str | None, empty_is_null: bool = False
) -> DataFrame:
    """Conform an extract to a declared schema.

    Column names are lowercased, declared columns are cast or added as typed nulls, and extra columns come last.
    The appliance does not distinguish empty strings from nulls; set `empty_is_null` to convert them to null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.columns):
        raise ValueError(f"Column names differ only in case: {', '.join(df.columns)}.")
    target_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    target_types |= {
        name: field.dataType
        for name, field in source_fields.items()
        if name not in target_types
    }
    columns = []
    for name, data_type in target_types.items():
        value = (
            quoted_col(source_fields[name].name) if name in source_fields else lit(None)
        ).cast(data_type)
        columns.append(
            (
                empty_as_null(value)
                if empty_is_null and data_type == StringType()
                else value
            ).alias(name)
        )
    return df.select(*columns)
