"""Parse train positions from captured map pages. Spark has no HTML reader, so executors parse them in Python."""

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.sources.polls import MAP_FEED, get_successful_polls

# Index of each field in a train marker's title after splitting on single spaces.
_TITLE_FIELD_INDEXES = {"train": 0, "station": 2, "status": 3, "direction": 4}

# HTML void elements have no end tag, so they can never be a parent.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKER_FIELDS = ("line_name", "title", "station_code")
_MARKER_LIST_TYPE = pa.list_(
    pa.struct([(name, pa.string()) for name in _MARKER_FIELDS])
)


class _MarkerParser(HTMLParser):
    """Collects every ``div.tip`` along with its parent's first CSS class."""

    def __init__(self) -> None:
        super().__init__()
        self.markers: list[tuple[str | None, ...]] = []
        self._open: list[tuple[str, str | None]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_values = {name: value or "" for name, value in reversed(attrs)}
        classes = attr_values.get("class", "").split()
        if tag == "div" and "tip" in classes:
            parent_class = self._open[-1][1] if self._open else None
            self.markers.append(
                (
                    parent_class,
                    attr_values.get("title"),
                    attr_values.get("data-statntcd"),
                )
            )
        if tag not in _VOID_ELEMENTS:
            self._open.append((tag, classes[0] if classes else None))

    def handle_endtag(self, tag: str) -> None:
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                return


def _parse_markers(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pages:
        markers_per_page = []
        for page in batch["body"].to_pylist():
            parser = _MarkerParser()
            parser.feed(page or "")
            markers_per_page.append(parser.markers)
        yield batch.drop_columns("body").append_column(
            "markers", pa.array(markers_per_page, _MARKER_LIST_TYPE)
        )


def train_positions(polls: DataFrame) -> DataFrame:
    """Return one row per train on each captured map page, numbered in document order."""
    return parse_train_positions(get_successful_polls(polls, MAP_FEED))


def parse_train_positions(polls: DataFrame) -> DataFrame:
    """Parse train positions from each poll's body. Stateless, so ``polls`` may be a streaming DataFrame."""
    pages = polls.selectExpr("poll_id", "polled_at AS seen_at", "body")
    marker_schema = ", ".join(f"{name}: string" for name in _MARKER_FIELDS)
    parsed_df = pages.mapInArrow(
        _parse_markers,
        f"poll_id long, seen_at timestamp_ntz, markers array<struct<{marker_schema}>>",
    )
    markers = parsed_df.select(
        "poll_id", "seen_at", F.posexplode("markers").alias("index", "marker")
    )
    title_tokens = F.split("marker.title", " ")
    return markers.withColumns(
        {name: F.get(title_tokens, n) for name, n in _TITLE_FIELD_INDEXES.items()}
    ).selectExpr(
        "poll_id",
        "index + 1 AS position",
        "seen_at",
        "marker.line_name",
        "train",
        "marker.station_code",
        "station",
        "status",
        "direction",
    )
