"""Readers that load folders of CSV files as export rows.

Fields are read by position as strings: extra fields are ignored and missing ones are null. File
names are relative to the input folder, so transaction IDs stay stable if that folder moves.

Large files are read in parallel splits, which carry no line numbers. A first pass, without parsing
any fields, counts the lines in each split and records a hash of each file's first line.
"""

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics import files
from txmetrics.functions import parsing, text
from txmetrics.operators.lookup import prepare_lookup
from txmetrics.schema import RAW_FIELDS, RAW_SCHEMA

# Quotes in quoted fields are escaped by doubling. Whitespace is preserved until normalisation.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILES_PER_READ = 100_000

Paths = str | list[str]

_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_KEYS = ["file_path", "split_start"]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files at `path` without opening them, as `source_file` and `path` columns."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(F.col("_metadata.file_path").alias("source_file"), "path")


def iter_path_batches(
    listing: DataFrame, batch_size: int = FILES_PER_READ
) -> Iterator[list[str]]:
    """Yield the listed paths in batches of up to `batch_size`, with glob characters escaped."""
    rows = listing.select("path").toLocalIterator()
    while paths := [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", row.path)
        for row in islice(rows, batch_size)
    ]:
        yield paths


def read_export_files(
    spark: SparkSession, path: Paths, record_end: str | None = None
) -> DataFrame:
    """Read CSV files with optional headers. For a list of files, `source_file` is the full path.

    A file's first line is treated as a header unless it contains a date, and every line equal to
    the header is dropped. Setting the `record_end` delimiter allows line breaks inside quoted
    fields but limits parallelism to one task per file; `line_no` then counts records.
    """
    if record_end:
        reader = spark.read.options(**CSV_DIALECT, multiLine=True, lineSep=record_end)
        records = reader.csv(path, RAW_SCHEMA)
        lines = _with_line_numbers(
            records, path, F.to_json(F.array(*RAW_FIELDS)), *RAW_FIELDS
        )
    else:
        lines = _read_numbered_lines(spark, path)
    data_lines = lines.filter(
        ~F.col("like_first_line") | F.col("line_text").rlike(r"\d/\d")
    )
    return (
        data_lines.select("source_file", "line_no", *RAW_FIELDS)
        if record_end
        else _parse_lines(data_lines)
    )


def read_partner_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Like `read_export_files`, but always treat each file's first line as its header."""
    return _parse_lines(
        _read_numbered_lines(spark, path).filter(~F.col("like_first_line"))
    )


def parse_partner_lines(lines: DataFrame) -> DataFrame:
    """Like `read_partner_files`, for a DataFrame of `source_file`, `line_no` and `line_text`."""
    headers = lines.groupBy("source_file").agg(
        F.min_by("line_text", "line_no").alias("line_text")
    )
    return _parse_lines(
        lines.join(prepare_lookup(headers), ["source_file", "line_text"], "left_anti")
    )


def _read_numbered_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read and number lines ending in LF or CRLF. A carriage return within a line is preserved."""
    line = F.expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return _with_line_numbers(spark.read.text(path, lineSep="\n"), path, line)


def _with_line_numbers(
    df: DataFrame, path: Paths, line: Column, *extra_columns: str
) -> DataFrame:
    """Return `source_file`, `line_no`, `line_text`, `like_first_line` and `extra_columns`."""
    spark = df.sparkSession
    # Both passes must use the same file splits, even if the cluster scales up between them.
    if spark.conf.get(_SPLITS_SETTING, None) is None:
        spark.conf.set(_SPLITS_SETTING, spark.sparkContext.defaultParallelism)
    lines = df.select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line_text"),
        *extra_columns,
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    splits = (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.min("place").alias("first_place"),
            F.min_by(F.xxhash64("line_text"), "place").alias("first_line"),
        )
        .select(
            *_SPLIT_KEYS,
            _relative_file_path(spark, path).alias("source_file"),
            (lines_before + 1 - F.col("first_place")).alias("shift"),
            F.first("first_line").over(file_window).alias("first_line"),
        )
    )
    return lines.join(prepare_lookup(splits), _SPLIT_KEYS, "left").select(
        F.coalesce("source_file", F.raise_error("the files' splits changed")).alias(
            "source_file"
        ),
        (F.col("place") + F.col("shift")).alias("line_no"),
        "line_text",
        F.xxhash64("line_text")
        .eqNullSafe(F.col("first_line"))
        .alias("like_first_line"),
        *extra_columns,
    )


def _relative_file_path(spark: SparkSession, path: Paths) -> Column:
    """Return `file_path` relative to `path`, or to the last folder before a glob pattern."""
    if not isinstance(path, str):
        return F.col("file_path")
    root = re.sub(r"[^/]*[*?{\[].*", "", path, flags=re.DOTALL) or "."
    prefix_pattern = rf"^[^/]*(?://[^/]*)?/(?:[^/]*/){{0,{files.depth(spark, root)}}}"
    encoded_path = F.regexp_replace("file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _parse_lines(lines: DataFrame) -> DataFrame:
    # Spark's parser drops NUL characters from a quoted field unless another field follows it.
    line = F.expr("if(contains(line_text, char(0)), line_text || ',', line_text)")
    fields = F.from_csv(line, RAW_SCHEMA, CSV_DIALECT)
    parsed_df = parsing.with_column_computed_once(
        lines.filter(~text.is_blank("line_text")), "fields", fields
    )
    return parsed_df.select("source_file", "line_no", "fields.*")
