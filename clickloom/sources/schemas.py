"""Explicit schemas for the input tables. Schema inference is avoided because it would read shard names as integers."""

PARAM_VALUE_TYPE = (
    "struct<string_value: string, int_value: bigint, double_value: double>"
)
PARAM_LIST_TYPE = f"array<struct<key: string, value: {PARAM_VALUE_TYPE}>>"

_CONNECTION_TYPE = "struct<effective_type: string, save_data: boolean>"
_ERROR_EVENT_TYPE = (
    "struct<filename: string, lineno: int, colno: int, error: string, message: string>"
)

EXPORT_SCHEMA = {
    "event_name": "string",
    "event_timestamp": "bigint",
    "event_date": "string",
    "user_pseudo_id": "string",
    "user_id": "string",
    "event_params": PARAM_LIST_TYPE,
    "user_properties": PARAM_LIST_TYPE,
    "device": (
        "struct<category: string, operating_system: string, operating_system_version: string,"
        " browser: string, mobile_marketing_name: string, mobile_brand_name: string,"
        " mobile_model_name: string, web_info: struct<browser: string, browser_version: string>>"
    ),
    "geo": "struct<continent: string, country: string, region: string>",
    "traffic_source": "struct<name: string, medium: string, source: string>",
    "ecommerce": "struct<purchase_revenue: double, purchase_revenue_in_usd: double>",
    "user_ltv": "struct<revenue: double, currency: string>",
    "table_suffix": "string",
    "loaded_at": "timestamp",
}

TABLE_SCHEMAS = {
    "export_events": EXPORT_SCHEMA,
    "export_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "page_loads": {
        "load_id": "bigint",
        "started_at": "timestamp",
        "user_pseudo_id": "string",
        "ga_session_id": "bigint",
        "page_location": "string",
        "page_type": "string",
        "device_category": "string",
        "nav_connection": _CONNECTION_TYPE,
        "moz_connection": _CONNECTION_TYPE,
        "webkit_connection": _CONNECTION_TYPE,
        "inner_width": "int",
        "client_width": "int",
        "body_width": "int",
        "inner_height": "int",
        "client_height": "int",
        "body_height": "int",
    },
    "vitals_reports": {
        "report_id": "bigint",
        "load_id": "bigint",
        "reported_at": "timestamp",
        "metric_name": "string",
        "metric_id": "string",
        "metric_value": "double",
        "metric_delta": "double",
        "rating": "string",
        "attribution": (
            "struct<largest_shift_target: string, element: string, event_target: string, event_type: string,"
            " load_state: string, largest_shift_time: double, lcp_entry: struct<start_time: double>,"
            " event_time: double>"
        ),
    },
    "browser_errors": {
        "error_id": "bigint",
        "load_id": "bigint",
        "occurred_at": "timestamp",
        "node_name": "string",
        "src": "string",
        "href": "string",
        "message_text": "string",
        "error_event": _ERROR_EVENT_TYPE,
        "original_event": _ERROR_EVENT_TYPE,
    },
    "browser_calls": {
        "call_id": "bigint",
        "load_id": "bigint",
        "occurred_at": "timestamp",
        "transport": "string",
        "request_url": "string",
        "response_url": "string",
        "ready_state": "int",
        "status": "int",
        "rejected": "boolean",
        "message": "string",
        "body_size": "int",
    },
    "page_snapshots": {
        "snapshot_id": "bigint",
        "captured_at": "timestamp",
        "url": "string",
        "html": "string",
    },
    "log_messages": {
        "message_id": "bigint",
        "published_at": "timestamp",
        "body": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
