"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from metrolag.domain import HOUR_COLUMNS
from metrolag.sources import folders

# Maps the twelve arrival record columns to their field names in the feed.
FEED_FIELDS = {
    "subway_id": "subwayId",
    "statn_nm": "statnNm",
    "statn_id": "statnId",
    "updn_line": "updnLine",
    "train_line_nm": "trainLineNm",
    "barvl_dt": "barvlDt",
    "btrain_no": "btrainNo",
    "bstatn_nm": "bstatnNm",
    "arvl_msg2": "arvlMsg2",
    "arvl_msg3": "arvlMsg3",
    "arvl_cd": "arvlCd",
    "recptn_dt": "recptnDt",
}

SCHEMAS = {
    "arrivals": (
        "snapshot_id bigint, row_num int, collected_at timestamp_ntz, "
        + ", ".join(f"{name} string" for name in FEED_FIELDS)
    ),
    "feed_polls": (
        "poll_id bigint, collector string, feed string, polled_at timestamp_ntz, http_status int, "
        "latency_ms double, error_count int, records_seen int, body string"
    ),
    "planner_calls": (
        "call_id bigint, endpoint string, station string, line bigint, to_station string, "
        "called_at timestamp_ntz, body string"
    ),
    "hour_matrix": (
        "matrix_id bigint, service_date date, station string, prev_station string, line bigint, "
        "direction string, " + ", ".join(f"{name} double" for name in HOUR_COLUMNS)
    ),
    "line_stops": (
        "stop_id bigint, line bigint, station string, run_time string, walk_s int, station_code string, "
        "transfer_flag string, transfer_lines array<string>, prev_names array<string>, "
        "next_names array<string>"
    ),
    "track_segments": (
        "segment_id bigint, line bigint, station string, prev_station string, direction string, "
        "run_time string"
    ),
    "line_headways": "line bigint, time_category string, headway_min double",
    "edge_delays": (
        "delay_id bigint, from_station string, to_station string, line bigint, time_category string, "
        "delay_s int"
    ),
    "segment_forecasts": (
        "forecast_id bigint, station string, prev_station string, forecast_at timestamp_ntz, yhat double"
    ),
    "route_requests": (
        "request_id bigint, origin string, destination string, start_line bigint, end_line bigint, "
        "departure_at timestamp_ntz"
    ),
    "trip_requests": (
        "trip_id bigint, route array<string>, requested_at timestamp_ntz, board_up string, board_down string"
    ),
    "holidays": "holiday_date date, holiday_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an optional input table, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if folders.exists(spark, table_path(data_dir, name))
        else None
    )
