"""Column names and table schemas."""

# Columns of the calls table, primary key first.
CALL_FIELDS = (
    "id",
    "address",
    "calltype",
    "calltime",
    "latitude",
    "longitude",
    "location",
)

# The same columns in CSV field order.
LINE_FIELDS = (
    "address",
    "calltype",
    "calltime",
    "latitude",
    "longitude",
    "location",
    "id",
)

# Table column -> JSON field name, in serialization order.
RECORD_FIELDS = {
    "address": "address",
    "calltype": "callType",
    "calltime": "dateTime",
    "latitude": "latitude",
    "longitude": "longitude",
    "location": "reportLocation",
    "id": "incidentId",
}

CALL_SCHEMA = ", ".join(f"{name} string" for name in CALL_FIELDS)
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS.values())

INPUT_SCHEMAS = {
    "calls": CALL_SCHEMA,
    "call_lines": "file_id bigint, line_no bigint, line string",
    "call_feed": f"msg_id bigint, received_at timestamp_ntz, {CALL_SCHEMA}",
    "call_archive": "bucket string, object_key string, stored_at timestamp_ntz, body string",
    "type_counts": "calltype string, count int",
    "watch_words": "topic string, word string",
}
