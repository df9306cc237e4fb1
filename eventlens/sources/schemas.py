"""Fixed schemas of the event tables.  Nothing is inferred from data."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(
    ("log_pos", LongType()), ("user_id", LongType()), ("item_id", LongType()),
    ("category_id", IntegerType()), ("behavior", StringType()), ("ts", LongType()),
)
SENSOR_READINGS = _schema(
    ("seq", LongType()), ("sensor_id", StringType()), ("ts", LongType()),
    ("vc", IntegerType()), ("arrival_ms", LongType()),
)
SENSOR_LINES = _schema(("seq", LongType()), ("line", StringType()))
WORD_LINES = _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()))
AD_CLICKS = _schema(
    ("user_id", LongType()), ("ad_id", LongType()), ("province", StringType()),
    ("city", StringType()), ("ts", LongType()),
)
LOGIN_EVENTS = _schema(
    ("seq", LongType()), ("user_id", LongType()), ("ip", StringType()),
    ("event_type", StringType()), ("event_time", LongType()),
)
ORDER_EVENTS = _schema(
    ("seq", LongType()), ("order_id", LongType()), ("event_type", StringType()),
    ("tx_id", StringType()), ("event_time", LongType()),
)
RECEIPTS = _schema(
    ("seq", LongType()), ("tx_id", StringType()), ("pay_channel", StringType()),
    ("event_time", LongType()),
)
MARKETING_EVENTS = _schema(
    ("seq", LongType()), ("user_id", LongType()), ("behavior", StringType()),
    ("channel", StringType()), ("ts", LongType()),
)
SWITCH_CONTROLS = _schema(("control_id", LongType()), ("issued_ms", LongType()), ("switch", StringType()))

SCHEMAS: dict[str, StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "word_lines": WORD_LINES,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "marketing_events": MARKETING_EVENTS,
    "switch_controls": SWITCH_CONTROLS,
}
