"""Batch camera-message jobs: decoding and publishing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import traffic as ops
from loglens.sources.kafka import write_kafka
from loglens.session import scratch_path
from loglens.sources.tables import read_table, stored


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The camera message table."""
    return read_table(spark, base, "camera_messages")


def decode_camera_events(spark: SparkSession, base: str) -> DataFrame:
    """Camera, event time and integer speed of every JSON-object message."""
    return ops.decode_events(messages(spark, base).select("partition", "offset", "value"))


def camera_event_publish(
    spark: SparkSession, base: str, brokers: str | None = None, topic: str | None = None
) -> DataFrame:
    """The events to publish; sent to ``topic`` as keyless JSON messages when brokers are given."""
    events = ops.publishable_events(messages(spark, base).select("partition", "offset", "value"))
    if brokers and topic:
        write_kafka(ops.event_payload(events), brokers, topic)
    return events


def camera_record_events(
    spark: SparkSession, base: str, output: str | None = None, brokers: str | None = None, topic: str | None = None
) -> DataFrame:
    """Reads raw camera record files and sends every record on as a JSON event without a key.

    Events go to ``topic`` when brokers are given, else as JSON lines to ``output``. Returns what was
    sent, with the file and line of each record.
    """
    lines = read_table(spark, base, "camera_records").select("source_file", "line_no", "line")
    events = ops.record_events(lines, keep=("source_file", "line_no"))
    messages = ops.event_payload(events.select(F.struct(*ops.RECORD_FIELDS).alias("event")))
    if brokers and topic:
        write_kafka(messages, brokers, topic)
    else:
        messages.write.mode("overwrite").text(output or scratch_path(spark, "camera-record-events"))
    return events


def road_traffic_by_hour(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """How busy and how fast each road was in every hour; written as Parquet."""
    return stored(ops.road_hours(messages(spark, base).select("value")), "road-traffic-by-hour", output)


def camera_travel_times(spark: SparkSession, base: str, output: str | None = None, longest: int = 3600) -> DataFrame:
    """How long cars take from one camera to the next, and how many make each trip; written as Parquet."""
    return stored(ops.camera_trips(messages(spark, base).select("value"), longest=longest), "camera-travel-times", output)


# Decodable messages: the value is a JSON object.
DECODED_EVENTS_SQL = """
WITH m AS (SELECT partition, "offset", ts, value FROM camera_messages
           WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
d AS (SELECT partition, "offset", ts,
             json_extract_string(value, '$.camera_id') AS camera_id,
             json_extract_string(value, '$.car_id') AS car_id,
             json_extract_string(value, '$.event_time') AS et,
             json_extract_string(value, '$.speed') AS sp,
             json_extract_string(value, '$.road_id') AS road_id
      FROM m),
e AS (SELECT *, CASE WHEN regexp_full_match(et, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(et, '%Y-%m-%d %H:%M:%S') END AS event_time,
                CASE WHEN regexp_full_match(sp, '-?[0-9]+') THEN TRY_CAST(sp AS INTEGER) END AS speed
      FROM d)
"""

DECODE_CAMERA_EVENTS_SQL = DECODED_EVENTS_SQL + 'SELECT partition, "offset", camera_id, event_time, speed FROM e'

CAMERA_EVENT_PUBLISH_SQL = DECODED_EVENTS_SQL + """
SELECT partition, "offset", struct_pack(camera_id := camera_id, car_id := car_id, event_time := et, speed := sp, road_id := road_id) AS event
FROM e
"""

CAMERA_WINDOWS_SQL_TEMPLATE = DECODED_EVENTS_SQL + """
, v AS (SELECT *, CAST(floor(epoch({time})) AS BIGINT) AS t FROM e WHERE camera_id IS NOT NULL AND speed IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT camera_id, speed, (t // 10) * 10 AS s FROM v
      UNION ALL SELECT camera_id, speed, (t // 10) * 10 - 10 AS s FROM v)
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start, make_timestamp(CAST(s + 20 AS BIGINT) * 1000000) AS window_end, camera_id,
       CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS n, sum(speed) / count(*) AS speed_avg
FROM w GROUP BY s, camera_id
"""

CAMERA_SPEED_WINDOWS_SQL = CAMERA_WINDOWS_SQL_TEMPLATE.replace("{time}", "event_time")

CAMERA_ARRIVAL_WINDOWS_SQL = CAMERA_WINDOWS_SQL_TEMPLATE.replace("{time}", "ts")

CAMERA_MINUTE_STORE_SQL = DECODED_EVENTS_SQL + """
, v AS (SELECT *, CAST(floor(epoch(event_time)) AS BIGINT) AS t FROM e WHERE camera_id IS NOT NULL AND speed IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT camera_id, speed, (t // 10) * 10 AS s FROM v
      UNION ALL SELECT camera_id, speed, (t // 10) * 10 - 10 AS s FROM v),
agg AS (SELECT s + 20 AS e_end, camera_id, CAST(sum(speed) AS BIGINT) AS speed_sum, count(*) AS n FROM w GROUP BY s, camera_id),
entries AS (SELECT strftime(to_timestamp(e_end) AT TIME ZONE 'UTC', '%Y%m%d') || '_' || camera_id AS key,
                   strftime(to_timestamp(e_end) AT TIME ZONE 'UTC', '%H%M') AS field,
                   CAST(speed_sum AS VARCHAR) || '_' || CAST(n AS VARCHAR) AS value, e_end
            FROM agg WHERE n > 0)
SELECT key, field, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY e_end DESC) AS rn FROM entries) WHERE rn = 1
"""

CAMERA_RECORD_EVENTS_SQL = """
WITH r AS (SELECT source_file, line_no, string_split(line, ',') AS f FROM camera_records WHERE NOT starts_with(line, ';'))
SELECT source_file, line_no, f[1] AS camera_id, f[3] AS car_id, f[5] AS event_time, f[7] AS speed, f[14] AS road_id FROM r WHERE len(f) >= 14
"""

ROAD_TRAFFIC_BY_HOUR_SQL = DECODED_EVENTS_SQL.replace("SELECT partition, \"offset\", ts, value FROM camera_messages", "SELECT DISTINCT 0 AS partition, 0 AS \"offset\", 0 AS ts, value FROM camera_messages") + """
SELECT road_id, date_trunc('hour', event_time) AS hour, count(*) AS n, count(DISTINCT car_id) AS cars, avg(speed) AS speed_avg
FROM e WHERE road_id IS NOT NULL AND speed IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""

CAMERA_TRAVEL_TIMES_SQL = DECODED_EVENTS_SQL + """
, s AS (SELECT DISTINCT car_id, event_time AS seen, camera_id FROM e WHERE car_id IS NOT NULL AND camera_id IS NOT NULL AND event_time IS NOT NULL),
t AS (SELECT car_id, lag(camera_id) OVER w AS from_camera, camera_id AS to_camera, date_diff('second', lag(seen) OVER w, seen) AS sec
      FROM s WINDOW w AS (PARTITION BY car_id ORDER BY seen, camera_id))
SELECT from_camera, to_camera, count(*) AS trips, count(DISTINCT car_id) AS cars, avg(sec) AS seconds_avg, min(sec) AS seconds_min
FROM t WHERE from_camera <> to_camera AND sec <= 3600 GROUP BY 1, 2
"""

CAMERA_EVENT_ARCHIVE_SQL = DECODED_EVENTS_SQL.replace("SELECT partition, \"offset\", ts, value FROM camera_messages", "SELECT DISTINCT 0 AS partition, 0 AS \"offset\", 0 AS ts, value FROM camera_messages") + """
SELECT CAST(event_time AS DATE) AS day, event_time, camera_id, car_id, CAST(speed AS BIGINT) AS speed, road_id
FROM e WHERE camera_id IS NOT NULL AND speed IS NOT NULL AND event_time IS NOT NULL
"""
