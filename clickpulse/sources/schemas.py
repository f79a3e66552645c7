"""Declared layouts of the raw inputs.

Reading with a declared schema skips inference, fails loudly on a layout
change and lets Spark prune columns and push filters into the Parquet scan.
Zone-less times are ``TIMESTAMP_NTZ`` as stored; they hold UTC wall-clock time.
"""

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: User actions on the shop site, one row per logged action (fields of the
#: ``_``-separated daily action log, in order).
VISIT_ACTIONS = _schema(
    ("action_date", S), ("user_id", L), ("session_id", S), ("page_id", L), ("action_time", S),
    ("search_keyword", S), ("click_category_id", S), ("click_product_id", S),
    ("order_category_ids", S), ("order_product_ids", S), ("pay_category_ids", S),
    ("pay_product_ids", S), ("city_id", L))
#: Raw ad-impression log lines.
AD_LOG_LINES = _schema(("line_no", L), ("line", S))
#: Records of a Kafka topic as a table.
VIDEO_TOPIC = _schema(("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("record_key", S),
                      ("record_value", S), ("record_ts", NTZ))
#: Row keys of the existing-users lookup table.
KNOWN_USERS = _schema(("user_id", S), ("first_seen", NTZ))
#: Saved consumer-group progress: ``topic^partition`` -> next offset to read.
CONSUMER_OFFSETS = _schema(("group_id", S), ("topic_partition", S), ("offset_value", S))
#: Key-value store snapshot.
KV_STATE = _schema(("state_key", S), ("field", S), ("value", S))
#: Key-value change log.
KV_CHANGES = _schema(("seq", L), ("op", S), ("state_key", S), ("field", S), ("value", S), ("delta", D))
#: Lines of the comma-separated word feed.
WORD_LINES = _schema(("line_id", L), ("received_at", NTZ), ("line", S))
#: Access-log times, one per line.
ACCESS_LINES = _schema(("line_no", L), ("value", S))
#: User profiles as JSON lines.
PROFILE_JSON = _schema(("line_no", L), ("line", S))

TABLES: dict[str, T.StructType] = {
    "visit_actions": VISIT_ACTIONS,
    "ad_log_lines": AD_LOG_LINES,
    "video_topic": VIDEO_TOPIC,
    "known_users": KNOWN_USERS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "kv_state": KV_STATE,
    "kv_changes": KV_CHANGES,
    "word_lines": WORD_LINES,
    "access_lines": ACCESS_LINES,
    "profile_json": PROFILE_JSON,
}

#: Column order of the ``_``-separated action log lines.
ACTION_LOG_FIELDS = [f.name for f in VISIT_ACTIONS.fields]
