"""Tests for the CLI and for running each job on empty tables."""

import datetime as dt
from types import SimpleNamespace

import pytest

from metrolag.cli import LOCAL_OUTPUT, build_parser, configure_persistent_output
from metrolag.workspace import new_folder
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_job_parameters_are_parsed_as_typed_options():
    args = build_parser().parse_args(
        ["daily_segment_etl", "--data-dir", "d", "--dates", "2024-05-01", "2024-05-02"]
    )
    assert (args.dates, args.as_of) == (
        [dt.date(2024, 5, 1), dt.date(2024, 5, 2)],
        None,
    )


def test_output_defaults_to_persistent_local_dir_without_shared_dir(
    tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    settings = {}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(master="local[2]")
    )
    configure_persistent_output(session)
    assert new_folder(session, "models").startswith(
        f"{tmp_path}/{LOCAL_OUTPUT}/models-"
    )
