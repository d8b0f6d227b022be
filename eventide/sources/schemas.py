"""Explicit schemas of the event tables; readers never infer schemas from data."""

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CLICK_EVENTS = _struct(("click_id", L), ("user_name", S), ("url", S), ("ts", L), ("ingest_time", TS))
CLICK_LINE = _struct(("user_name", S), ("url", S), ("ts", L))
CLICK_FEED = _struct(("msg_offset", L), ("shard", I), ("value", S), ("arrival", TS))
LOGIN_EVENTS = _struct(("login_id", L), ("user_id", S), ("ip", S), ("event_type", S), ("ts", L))
ORDER_EVENTS = _struct(("event_id", L), ("user_id", S), ("order_id", S), ("event_type", S), ("ts", L))
PAYMENT_LOGS = _struct(("pay_id", L), ("order_id", S), ("source", S), ("status", S), ("ts", L))
PAYMENT_FEED = _struct(("pay_id", L), ("order_id", S), ("source", S), ("status", S), ("ts", L), ("arrival", TS))
GIFT_RECORDS = _struct(("host_id", S), ("fans_id", S), ("gift_count", I), ("gift_time", S))
PHONE_STAYS = _struct(
    ("phone_hash", S), ("grid_id", S), ("city_id", S), ("county_id", S), ("stay", I),
    ("enter_time", S), ("leave_time", S), ("day", S),
)
CHANGE_RECORDS = _struct(("msg_offset", L), ("value", S))
BEHAVIOR_LOG = _struct(("line_no", L), ("line", S))
CELL_MUTATIONS = _struct(
    ("mutation_id", L), ("rowkey", S), ("family", S), ("qualifier", S), ("ts", L),
    ("value", S), ("op", S),
)
WIDE_ROWS = T.StructType([
    T.StructField("rowkey", S, True),
    T.StructField("family1", _struct(("q1", S)), True),
    T.StructField("family2", _struct(("q2", S), ("q3", S)), True),
])
ACTION_RULES = _struct(("rule_id", L), ("action1", S), ("action2", S), ("effective_from", TS))
DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

BY_NAME = {
    "click_events": CLICK_EVENTS,
    "click_feed": CLICK_FEED,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "payment_logs": PAYMENT_LOGS,
    "payment_feed": PAYMENT_FEED,
    "gift_records": GIFT_RECORDS,
    "phone_stays": PHONE_STAYS,
    "change_records": CHANGE_RECORDS,
    "behavior_log": BEHAVIOR_LOG,
    "cell_mutations": CELL_MUTATIONS,
    "wide_rows": WIDE_ROWS,
    "action_rules": ACTION_RULES,
    "documents": DOCUMENTS,
}
