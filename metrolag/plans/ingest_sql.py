"""DuckDB SQL equivalents of the jobs that ingest JSON feed responses."""

from metrolag.sources.tables import FEED_FIELDS

_PARSEABLE_RESPONSES = """
SELECT poll_id, polled_at, collector, json_extract(reply, '$.realtimeArrivalList') AS listed,
    if(json_type(listed) = 'OBJECT', [listed], json_extract(reply, '$.realtimeArrivalList[*]')) AS records
FROM (
    SELECT DISTINCT poll_id, polled_at, collector, try_cast(body AS JSON) AS reply
    FROM feed_polls WHERE feed = 'arrival_json' AND http_status = 200)
WHERE json_type(reply) = 'OBJECT'
"""

LANDED_SNAPSHOTS = f"""
SELECT poll_id, polled_at AS collection_time, collector AS source, len(records)::INT AS record_count
FROM ({_PARSEABLE_RESPONSES})
"""

SNAPSHOT_RECORDS = f"""
SELECT poll_id, position::INT AS position, polled_at AS collected_at,
    {", ".join(f"record ->> '{field}' AS {column}" for column, field in FEED_FIELDS.items())}
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS position FROM ({_PARSEABLE_RESPONSES}))
"""
