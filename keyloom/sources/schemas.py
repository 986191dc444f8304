"""Explicit schemas for the input tables. Schema inference is never used."""

NUMBERED_LINES = "line_id bigint, line string"
LABEL_LINES = "line_id bigint, run_name string, line string"
RATING_LOG = "seq bigint, title string, user_id bigint, rating int"
KV_LOG = "seq bigint, ts timestamp, op string, kv_key string, kv_value string"
KV_WRITES = "seq bigint, kv_key string, kv_value string"
REPLICA_FEED = "seq bigint, kv_key string, kv_value string, write_version bigint"
KV_HISTORY = (
    "op_id bigint, thread_id bigint, op string, kv_key string, kv_value string, "
    "start_us bigint, end_us bigint"
)
CLIENT_LOG = (
    "op_id bigint, thread_id bigint, event string, op string, kv_key string, kv_value string, "
    "time_us bigint"
)
STUDENT_LOG = "seq bigint, ts timestamp, student string, room string"
CAPACITY_LOG = "seq bigint, ts timestamp, room string, capacity string"
KEYED_RECORDS = "seq bigint, ts timestamp, key string, value string"
STUDENT, CAPACITY = LOGS = ("student", "capacity")
MERGED_RECORDS = f"log_name string, {KEYED_RECORDS}"
CREDENTIALS = "account_id bigint, plaintext string, pw_hash string"
LOGIN_ATTEMPTS = "attempt_id bigint, account_id bigint, plaintext string"
PASSWORD_BATCHES = (
    "request_id bigint, op string, log_rounds smallint, passwords array<string>, "
    "hashes array<string>"
)
DOCUMENTS = "doc_id bigint, text string"

TABLES = {
    "rating_lines": NUMBERED_LINES,
    "rating_log": RATING_LOG,
    "edge_lines": NUMBERED_LINES,
    "label_lines": LABEL_LINES,
    "kv_log": KV_LOG,
    "replica_feed": REPLICA_FEED,
    "kv_history": KV_HISTORY,
    "student_log": STUDENT_LOG,
    "capacity_log": CAPACITY_LOG,
    "credentials": CREDENTIALS,
    "login_attempts": LOGIN_ATTEMPTS,
    "password_batches": PASSWORD_BATCHES,
    "documents": DOCUMENTS,
}
