"""Table layouts of the audit trail, its detail records and the replicas.

Every column is nullable. Timestamps are wall-clock values without a zone
(``timestamp_ntz``) kept to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
INT = T.IntegerType()

# The 20 columns of the unified audit trail, in the order the listing emits them.
TRAIL_FIELDS = [
    ("audit_type", S),
    ("sessionid", S),
    ("os_username", S),
    ("userhost", S),
    ("terminal", S),
    ("instance_id", S),
    ("dbid", S),
    ("authentication_type", S),
    ("dbusername", S),
    ("client_program_name", S),
    ("entry_id", S),
    ("statement_id", S),
    ("event_timestamp", TS),
    ("event_timestamp_utc", TS),
    ("action_name", S),
    ("return_code", INT),
    ("os_process", S),
    ("transaction_id", S),
    ("scn", S),
    ("object_schema", S),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRAIL_SCHEMA = _struct(TRAIL_FIELDS)
TRAIL_COLUMNS = [n for n, _ in TRAIL_FIELDS]

EVENT_TIME = "event_timestamp"
SESSION = "sessionid"
SQL_TEXT = "sql_text"

# Raw audit records holding the SQL text of each event.
DETAIL_SCHEMA = _struct(
    [
        ("audit_type", S),
        ("sessionid", S),
        ("os_username", S),
        ("os_user", S),
        ("userhost", S),
        ("dbusername", S),
        ("action_name", S),
        ("event_timestamp", TS),
        ("sql_text", S),
    ]
)
DETAIL_COLUMNS = DETAIL_SCHEMA.fieldNames()

# Older trail format.
LEGACY_SCHEMA = _struct(
    [
        ("username", S),
        ("userhost", S),
        ("obj_name", S),
        ("action", INT),
        ("action_name", S),
        ("priv_used", S),
        ("extended_timestamp", TS),
        ("entryid", T.LongType()),
    ]
)
LEGACY_COLUMNS = LEGACY_SCHEMA.fieldNames()

# Replica kept by the keyed (session or instant) policies: trail, page position,
# a random UUID per stored row, and the SQL text.
KEYED_REPLICA_SCHEMA = _struct(TRAIL_FIELDS + [("rnum", INT), ("uuid", S), ("sql_text", S)])
KEYED_REPLICA_COLUMNS = KEYED_REPLICA_SCHEMA.fieldNames()

# Replica kept by the append and high-water-mark policies.
APPEND_REPLICA_SCHEMA = _struct(TRAIL_FIELDS + [("sql_text", S), ("rnum", INT), ("rn", INT)])
APPEND_REPLICA_COLUMNS = APPEND_REPLICA_SCHEMA.fieldNames()

# A listing page: joined trail rows with their global rank and page position.
PAGE_COLUMNS = TRAIL_COLUMNS + ["sql_text", "rn", "rnum"]

# Declared widths of the replica's VARCHAR columns, in code points.
DEFAULT_WIDTH = 50
WIDTHS = {"client_program_name": 255}
SQL_TEXT_LIMIT = 4000

# The 105 columns of the full wide export of the unified trail, in export order.
WIDE_COLUMNS = """
audit_type sessionid proxy_sessionid os_username userhost terminal instance_id dbid
authentication_type dbusername dbproxy_username external_userid global_userid
client_program_name dblink_info xs_user_name xs_sessionid entry_id statement_id
event_timestamp event_timestamp_utc action_name return_code os_process transaction_id scn
execution_id object_schema object_name sql_text sql_binds application_contexts
client_identifier new_schema new_name object_edition system_privilege_used
system_privilege audit_option object_privileges role target_user excluded_user
excluded_schema excluded_object current_user additional_info unified_audit_policies
fga_policy_name
xs_inactivity_timeout xs_entity_type xs_target_principal_name xs_proxy_user_name
xs_datasec_policy_name xs_schema_name xs_callback_event_type xs_package_name
xs_procedure_name xs_enabled_role xs_cookie xs_ns_name xs_ns_attribute
xs_ns_attribute_old_val xs_ns_attribute_new_val
dv_action_code dv_action_name dv_extended_action_code dv_grantee dv_return_code
dv_action_object_name dv_rule_set_name dv_comment dv_factor_context dv_object_status
ols_policy_name ols_grantee ols_max_read_label ols_max_write_label ols_min_write_label
ols_privileges_granted ols_program_unit_name ols_privileges_used ols_string_label
ols_label_component_type ols_label_component_name ols_parent_group_name ols_old_value
ols_new_value
rman_session_recid rman_session_stamp rman_operation rman_object_type rman_device_type
dp_text_parameters1 dp_boolean_parameters1 direct_path_num_columns_loaded rls_info
ksacl_user_name ksacl_service_name ksacl_source_location
protocol_session_id protocol_return_code protocol_action_name protocol_userhost
protocol_message
""".split()

_TRAIL_TYPES = dict(TRAIL_FIELDS)
WIDE_SCHEMA = _struct([(c, _TRAIL_TYPES.get(c, S)) for c in WIDE_COLUMNS])


def width_of(column: str) -> int:
    """Declared maximum length, in code points, of a replica string column."""
    return WIDTHS.get(column, DEFAULT_WIDTH)
