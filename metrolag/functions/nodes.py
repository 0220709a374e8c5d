"""Routing graph node ids, which combine a station and one of its lines as ``station_N호선``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolag.domain import LINE_SUFFIX

# Station names may contain underscores, so split on the last one.
_NODE_ID_PATTERN = rf"(?s)\A(.*)_(-?[0-9]+){LINE_SUFFIX}\z"


def node_id(station: Column | str, line: Column | str) -> Column:
    return F.concat(station, F.lit("_"), line, F.lit(LINE_SUFFIX))


def node_station(node: Column | str) -> Column:
    return F.regexp_extract(node, _NODE_ID_PATTERN, 1)


def node_line(node: Column | str) -> Column:
    return F.regexp_extract(node, _NODE_ID_PATTERN, 2).try_cast("bigint")


def feed_line_id(line: Column) -> Column:
    """Return the line id used by the arrival feed: the line number plus 1000, as a string."""
    return (line.cast("decimal(20)") + 1000).cast("string")
