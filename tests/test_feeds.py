"""Tests for parsing JSON and XML responses and HTML map pages. The malformed responses are synthetic."""

import csv
import datetime as dt
import logging
import re
from xml.etree import ElementTree

import pytest
from metrolag.sources.arrival_xml import parse_xml_replies
from metrolag.sources.polls import JSON_FEED, get_successful_polls
from metrolag.sources.position_html import train_positions
from metrolag.sources.tables import read_table
from tests.plain_replies import parse_int
from tests.support import get_executed_plan, read_table_rows, write_tables


def read_successful_polls(data_dir: str, feed: str) -> list[dict]:
    polls_by_id = {
        poll["poll_id"]: poll for poll in read_table_rows(data_dir, "feed_polls")
    }
    return [
        poll
        for poll in polls_by_id.values()
        if (poll["feed"], poll["http_status"]) == (feed, 200)
    ]


def parse_child_element(
    row: ElementTree.Element, column_name: str, data_type: str
) -> object:
    first, *rest = column_name.split("_")
    text = row.findtext(first + "".join(map(str.capitalize, rest))) or None
    if text is None or data_type == "string":
        return text
    return (
        text.split(",")
        if data_type == "array<string>"
        else parse_int(text, 32 if data_type == "int" else 64)
    )


def write_poll_log(data_dir, feed: str, bodies: list[str]) -> str:
    """Write one poll per response body on consecutive days from 1 June 2024, with IDs starting at 0."""
    common_fields = {"collector": "c", "feed": feed, "http_status": 200}
    responses = (
        {"poll_id": n, "polled_at": dt.datetime(2024, 6, 1 + n), "body": body}
        for n, body in enumerate(bodies)
    )
    return write_tables(
        data_dir, feed_polls=[common_fields | response for response in responses]
    )


@pytest.mark.parametrize(
    "parse",
    [
        lambda polls_df: get_successful_polls(polls_df, JSON_FEED),
        parse_xml_replies,
        train_positions,
    ],
)
def test_responses_are_shuffled_once_by_poll_id(spark, odd_dir, parse):
    (exchange,) = re.findall(
        "Exchange .*",
        get_executed_plan(parse(read_table(spark, odd_dir, "feed_polls"))),
    )
    assert "poll_id" in exchange and "body" not in exchange
