"""Parse XML arrival feed responses, and read and write the arrivals as date-partitioned CSV."""

import re
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolag.functions.parsing import whole_number
from metrolag.sources import folders
from metrolag.sources.csv_files import read_by_header, read_csv, save_csv
from metrolag.sources.partitioned import append_writer
from metrolag.sources.polls import XML_FEED, deduplicate_polls, is_successful_poll
from metrolag.sources.tables import FEED_FIELDS

# Child elements of a <row> and their types. The feed uses camelCase names.
ROW_SCHEMA = {
    "row_num": "int",
    "selected_count": "int",
    "total_count": "int",
    "subway_id": "int",
    "updn_line": "string",
    "train_line_nm": "string",
    "statn_fid": "bigint",
    "statn_tid": "bigint",
    "statn_id": "bigint",
    "statn_nm": "string",
    "trnsit_co": "int",
    "ordkey": "string",
    "subway_list": "array<string>",
    "statn_list": "array<string>",
    "btrain_sttus": "string",
    "barvl_dt": "int",
    "btrain_no": "string",
    "bstatn_id": "bigint",
    "bstatn_nm": "string",
    "recptn_dt": "string",
    "arvl_msg2": "string",
    "arvl_msg3": "string",
    "arvl_cd": "int",
}

_TAGS = {
    name: re.sub("_(.)", lambda match: match[1].upper(), name) for name in ROW_SCHEMA
}
_ARRAY_COLUMNS = [
    name for name, data_type in ROW_SCHEMA.items() if data_type.startswith("array")
]

_DATED_FOLDER_GLOB = "*[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

# Collector file names contain timestamps with colons, which Hadoop's checksum layer cannot handle.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _extract_child_texts(row: ElementTree.Element) -> dict[str, str]:
    """Map each child tag to the text of its first occurrence, ignoring namespaces."""
    return {child.tag.rpartition("}")[2]: child.text or "" for child in reversed(row)}


def _parse_xml_rows(body: str | None) -> list[list[str | None]] | None:
    """Return the raw ``ROW_SCHEMA`` field values of each <row>, or None if the XML is missing or malformed."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    return [
        list(map(_extract_child_texts(row).get, _TAGS.values()))
        for row in root.findall("{*}row")
    ]


def _parse_responses(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_xml_rows(body.as_py()) for body in bodies],
        pa.list_(pa.list_(pa.string())),
    )


def parse_xml_replies(polls: DataFrame) -> DataFrame:
    """Return one row per XML feed poll, with its ``outcome`` and, if that is ``read``, its parsed ``rows``.

    The other outcomes are ``failed`` for an unsuccessful poll and ``unreadable`` for a malformed
    response, even if some of its rows are complete. Uses Python's XML parser because Spark's
    ``from_xml`` matches names case-insensitively and accepts trailing content after the root element.
    """
    xml_polls = polls.filter(F.col("feed") == XML_FEED).select(
        "poll_id", "polled_at", "http_status", "body"
    )
    parsed_rows = F.arrow_udf(_parse_responses, "array<array<string>>")(
        F.when(is_successful_poll(), F.col("body"))
    )
    outcome = (
        F.when(F.isnotnull("rows"), "read")
        .when(is_successful_poll(), "unreadable")
        .otherwise("failed")
    )
    return (
        deduplicate_polls(xml_polls)
        .withColumn("rows", parsed_rows)
        .select("poll_id", "polled_at", outcome.alias("outcome"), "rows")
    )


def _cast_field(name: str) -> Column:
    text = F.expr(f"nullif(row[{list(ROW_SCHEMA).index(name)}], '')")
    data_type = ROW_SCHEMA[name]
    if data_type == "string":
        return text
    return (
        F.split(text, ",") if name in _ARRAY_COLUMNS else whole_number(text, data_type)
    )


def extract_xml_arrivals(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one typed row per <row> element."""
    return responses.select(
        "poll_id", "polled_at", F.posexplode("rows").alias("index", "row")
    ).select(
        "poll_id",
        F.expr("index + 1 AS position"),
        F.expr("date(polled_at) AS call_date"),
        F.expr("substring(string(polled_at), 12, 8) AS api_calltime"),
        *(_cast_field(name).alias(name) for name in ROW_SCHEMA),
    )


def write_arrival_csv(arrivals: DataFrame, path: str) -> None:
    """Append arrivals as CSV partitioned by call date. Arrays are serialized in the feed's comma-separated format."""
    save_csv(
        append_writer(
            arrivals.withColumns(
                {name: F.array_join(name, ",") for name in _ARRAY_COLUMNS}
            ),
            "call_date",
        ),
        path,
    )


def read_stored_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``write_arrival_csv`` output under ``path``, with the schema of ``extract_xml_arrivals``."""
    columns = {
        "poll_id": "bigint",
        "position": "int",
        "call_date": "date",
        "api_calltime": "string",
    } | ROW_SCHEMA
    schema = ", ".join(
        f"{name} {'string' if name in _ARRAY_COLUMNS else data_type}"
        for name, data_type in columns.items()
    )
    return (
        read_csv(spark, path, schema)
        .withColumns({name: F.split(name, ",") for name in _ARRAY_COLUMNS})
        .select(*columns)
    )


def read_arrival_csv(
    spark: SparkSession, path: str, latest_dates: int | None = None
) -> DataFrame:
    """Read daily arrival CSV directories as the feed columns plus ``collected_at``, midnight on the directory's date.

    Accepts the output of ``write_arrival_csv`` and the ``YYYY-MM-DD/train*.csv`` files written by collectors.
    """
    date_dirs = sorted(
        folders.glob_paths(spark, f"{path}/{_DATED_FOLDER_GLOB}"),
        key=lambda date_dir: date_dir[-10:],
    )
    df = read_by_header(
        spark,
        date_dirs[::-1][:latest_dates],
        {column: (column, field) for column, field in FEED_FIELDS.items()},
        pathGlobFilter="{train,part-}*.csv",
        recursiveFileLookup=True,
        **_RAW_LOCAL_FS_OPTIONS,
    )
    date = F.regexp_extract("file", r"([0-9-]{10})/[^/]*\z", 1)
    return df.select(date.cast("timestamp_ntz").alias("collected_at"), *FEED_FIELDS)
