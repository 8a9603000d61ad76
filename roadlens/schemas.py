"""Column lists and schemas shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve raw history columns the cleaning step uses, in export order.
HISTORY_COLUMNS = [
    "crash_record_id",
    "crash_date",
    "posted_speed_limit",
    "device_condition",
    "weather_condition",
    "lighting_condition",
    "roadway_surface_cond",
    "road_defect",
    "injuries_total",
    "crash_hour",
    "crash_day_of_week",
    "crash_month",
]

# All columns of the history export, in its order.
EXPORT_COLUMNS = [
    "crash_record_id",
    "crash_date",
    "posted_speed_limit",
    "traffic_control_device",
    "device_condition",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
    "report_type",
    "crash_type",
    "damage",
    "prim_contributory_cause",
    "sec_contributory_cause",
    "street_no",
    "street_direction",
    "street_name",
    "beat_of_occurrence",
    "num_units",
    "most_severe_injury",
    "injuries_total",
    "crash_hour",
    "crash_day_of_week",
    "crash_month",
    "latitude",
    "longitude",
]

# The 13 model features, in model (vector) order.
FEATURES = [
    "device_faulty",
    "road_defect_int",
    "roadway_dry",
    "roadway_wet",
    "roadway_ice",
    "roadway_snow_slush",
    "daylight",
    "dusk",
    "dawn",
    "dark_with_light",
    "dark_no_light",
    "weather_clear",
    "posted_speed_limit_int",
]

# The cleaned table: six pass-through strings, 13 int codes, one bigint bucket.
CLEANED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["crash_record_id", "crash_date", "posted_speed_limit", "crash_hour", "crash_day_of_week", "crash_month"]]
    + [T.StructField(c, T.IntegerType()) for c in
       ["device_faulty", "injuries", "road_defect_int", "roadway_dry", "roadway_wet", "roadway_ice",
        "roadway_snow_slush", "daylight", "dusk", "dawn", "dark_with_light", "dark_no_light", "weather_clear"]]
    + [T.StructField("posted_speed_limit_int", T.LongType())]
)
CLEANED_COLUMNS = CLEANED_SCHEMA.fieldNames()

# The 22 fields of a crash stream message, in message order.
MESSAGE_FIELDS = [
    "crash_record_id",
    "crash_date",
    "crash_hour",
    "crash_day_of_week",
    "crash_month",
    "posted_speed_limit",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "roadway_surface_cond",
    "street_alignment",
    "road_defect",
    "crash_type",
    "damage",
    "main_cause",
    "secondary_cause",
    "street_number",
    "street_direction",
    "street_name",
    "latitude",
    "longitude",
]
MESSAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MESSAGE_FIELDS])

# Message fields whose feed key has another name; every other field keeps its name.
FEED_TO_MESSAGE_RENAMES = {
    "street_alignment": "alignment",
    "main_cause": "prim_contributory_cause",
    "secondary_cause": "sec_contributory_cause",
    "street_number": "street_no",
}

# The crash store: a UUID-shaped key followed by the 22 message fields.
STORE_COLUMNS = ["id"] + MESSAGE_FIELDS

# Top-level keys of a crash-feed record (39; every scalar arrives as text,
# location is a GeoJSON point).
FEED_RECORD_FIELDS = [
    "crash_record_id",
    "crash_date",
    "posted_speed_limit",
    "traffic_control_device",
    "device_condition",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
    "report_type",
    "crash_type",
    "intersection_related_i",
    "damage",
    "date_police_notified",
    "prim_contributory_cause",
    "sec_contributory_cause",
    "street_no",
    "street_direction",
    "street_name",
    "beat_of_occurrence",
    "num_units",
    "most_severe_injury",
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_reported_not_evident",
    "injuries_no_indication",
    "injuries_unknown",
    "crash_hour",
    "crash_day_of_week",
    "crash_month",
    "latitude",
    "longitude",
    "location",
    ":@computed_region_rpca_8um6",
]

# Landed stream messages (a topic dump): position, topic time and raw bytes.
MESSAGE_TABLE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("msg_value", T.BinaryType()),
])

# Landed crash-feed and congestion-feed HTTP responses.
FEED_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
CONGESTION_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# Report field lists (wide-column cells carry one field per cell).
SEGMENT_TEXT_FIELDS = ["from_street", "to_street", "traffic_direction"]
SEGMENT_SPEED_FIELDS = ["speed_month", "speed_week", "speed_day", "speed_hour"]
CAMERA_FIELDS = ["redlight_year", "redlight_months", "speed_year", "speed_months"]
CRASH_REPORT_FIELDS = ["crash_date", "address", "first_crash_type", "crash_type", "prim_cause", "damage"]
