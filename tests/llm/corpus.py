"""Small test corpora. All words, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metrolag.llm.tables import SCHEMAS
from tests.support import get_executed_plan

_SYLLABLES = [consonant + vowel for consonant, vowel in product("bdklmnprst", "aeioué")]
_VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=2)]

# Names that collide with the operators' internal columns, and two that need quoting.
CLASHING_COLUMNS = (
    "_work0",
    "_WORK1",
    "_key",
    "document",
    "cuts",
    "node",
    "size",
    "label",
    "lot",
    "features",
    "row",
    "a.b c",
)


def make_words(seed: object, count: int) -> list[str]:
    return random.Random(str(seed)).choices(_VOCABULARY, k=count)


def make_sentence(seed: object, count: int = 12) -> str:
    return " ".join(make_words(seed, count)).capitalize() + "."


def make_prose(seed: object, num_lines: int = 5) -> str:
    return "\n".join(make_sentence((seed, line)) for line in range(num_lines))


def bare_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(3)


def write_corpus_tables(
    spark: SparkSession, folder: Path, **tables: list[tuple]
) -> str:
    for name, schema in SCHEMAS.items():
        make_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, a duplicate row and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, make_prose("long", 16_000)),
        (9005, "x" * 50_000),
        (9006, make_prose("twice")),
        (9006, make_prose("twice")),
        (9007, make_prose("one")),
        (9007, make_prose("other")),
        (None, make_prose("anonymous")),
        (None, None),
        (
            9008,
            "\N{TRAIN} nul\0 no\N{NO-BREAK SPACE}break \x0b\x0c\x1c ÀÉ İ 한글\r\n"
            + make_prose("unusual"),
        ),
    ]


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CLASHING_COLUMNS, *extra_columns), F.lit("mine"))
    )


def collect_checking_columns(result: DataFrame) -> list[dict]:
    """Assert that the clashing columns were preserved, and return the collected rows without them."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.toArrow().to_pylist()
    assert all(row.pop(name) == "mine" for row in rows for name in CLASHING_COLUMNS)
    return rows


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(result: DataFrame) -> bool:
    return any(
        name in get_executed_plan(result) for name in ("Python", "Pandas", "InArrow")
    )
