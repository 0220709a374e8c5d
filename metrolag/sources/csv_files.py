"""Lossless CSV round trips, and header-based reading of external CSV files with varying schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolag.domain import SEGMENT_KEYS
from metrolag.operators.joins import lookup_join
from metrolag.settings import MAX_CSV_ROWS, SEGMENT_BUCKETS
from metrolag.sources.partitioned import partitioned_writer
from metrolag.workspace import checkpoint_dataframe

_BYTE_ORDER_MARK = "\ufeff"

# Safe as a sentinel: Unicode reserves this character for internal use, so it should not appear in the data.
_NONCHARACTER = "\ufdd0"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is null and a quoted one is an empty string. Spark only distinguishes them when
# nullValue is non-empty.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": _NONCHARACTER}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS file",
    "monotonically_increasing_id() AS file_order",
)


def save_csv(writer: DataFrameWriter, path: str, **options) -> None:
    """Save as CSV with a header and a per-file row limit, preserving spaces, quotes, line breaks and empty strings."""
    size_options = {"maxRecordsPerFile": MAX_CSV_ROWS.get(SparkSession.active())}
    writer.options(**_WRITE_OPTIONS | size_options | options).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str, **options
) -> DataFrame:
    """Read CSV in the dialect of ``save_csv``. Each file is read by one task, in row order."""
    return spark.read.schema(schema).options(**{**_READ_OPTIONS, **options}).csv(path)


def export_csv(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write ``df`` to a new directory and read it back. ``gzip`` compression uses the fastest level."""
    save_csv(
        df.write.option("zlib.compress.level", "BEST_SPEED"),
        path,
        compression=compression,
    )
    return read_csv(df.sparkSession, path, df.schema)


def _segment_bucket(station: Column | str, prev_station: Column | str) -> Column:
    return F.pmod(F.xxhash64(station, prev_station), "buckets").cast("int")


def export_by_segment(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by segment hash bucket for cheap single-segment reads, and read it back.

    A partition per segment would create millions of small files, so segments share hash buckets. The bucket
    count is stored in the partition path for ``read_segment`` to use.
    """
    spark = df.sparkSession
    with_bucket_count = df.withColumn("buckets", F.lit(SEGMENT_BUCKETS.get(spark)))
    save_csv(
        partitioned_writer(
            with_bucket_count.withColumn("bucket", _segment_bucket(*SEGMENT_KEYS)),
            "buckets",
            "bucket",
        ),
        path,
    )
    return read_csv(spark, path, df.schema, recursiveFileLookup=True)


def read_segment(
    spark: SparkSession, path: str, schema: str, station: str, prev_station: str
) -> DataFrame:
    """Read one segment from ``export_by_segment`` output, using partition pruning to scan only its bucket."""
    df = read_csv(spark, path, f"{schema}, buckets int, bucket int")
    in_bucket = F.col("bucket") == _segment_bucket(F.lit(station), F.lit(prev_station))
    matches_segment = (F.col("station") == station) & (
        F.col("prev_station") == prev_station
    )
    return df.filter(in_bucket & matches_segment).drop("buckets", "bucket")


def file_name(path: Column) -> Column:
    """Extract the decoded file name from a URL-encoded ``_metadata`` file path."""
    return F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _read_headers(
    spark: SparkSession, path: str | list[str], aliases: Sequence[str], options: dict
) -> DataFrame:
    """Return each ``file`` with its ``header``: the fields of the first line that contains any of ``aliases``."""
    raw_line_options = {
        **options,
        "header": False,
        "sep": _NONCHARACTER,
        "quote": _NONCHARACTER,
    }
    lines = read_csv(spark, path, "text string", **raw_line_options).selectExpr(
        *_FILE_METADATA_EXPRS, "text"
    )
    candidates = lines.filter(
        " OR ".join(f"contains(text, '{name}')" for name in aliases)
    )
    fields = F.split(
        F.translate(F.min_by("text", "file_order"), f'"\r{_BYTE_ORDER_MARK}', ""), ","
    )
    return candidates.groupBy("file").agg(fields.alias("header"))


def read_by_header(
    spark: SparkSession,
    path: str | list[str],
    column_aliases: Mapping[str, Sequence[str]],
    **options,
) -> DataFrame:
    """Read CSV files with differing schemas, resolving columns from each file's header.

    ``column_aliases`` maps each output column to its accepted header names. Files without the first column are
    skipped; other missing columns are null. All values are strings. ``file`` is the row's source path and
    ``file_order`` increases monotonically within each file.
    """

    def build_position_expr(aliases: Sequence[str]) -> str:
        alias_positions = ", ".join(
            f"nullif(array_position(header, '{name}'), 0)" for name in aliases
        )
        return f"int(coalesce({alias_positions}))"

    headers = _read_headers(spark, path, next(iter(column_aliases.values())), options)
    column_positions = checkpoint_dataframe(
        headers.selectExpr(
            "*",
            *(
                f"{build_position_expr(aliases)} AS {column}"
                for column, aliases in column_aliases.items()
            ),
        )
    )
    raw_columns = [
        f"c{index}"
        for index in range(
            column_positions.agg(F.max(F.size("header"))).first()[0] or 1
        )
    ]
    lines = read_csv(
        spark,
        path,
        ", ".join(f"{column} string" for column in raw_columns),
        header=False,
        **options,
    )
    rows = lookup_join(
        lines.selectExpr(*_FILE_METADATA_EXPRS, *raw_columns),
        column_positions,
        ["file"],
        "inner",
    ).withColumn("cells", F.array(*raw_columns))
    # Drop header rows. The first field is not compared because it may begin with a byte order mark.
    data_rows = rows.filter(
        "slice(cells, 2, size(header) - 1) != slice(header, 2, size(header) - 1)"
    )
    return data_rows.selectExpr(
        "file",
        "file_order",
        *(f"element_at(cells, {name}) AS {name}" for name in column_aliases),
    )
