"""Helpers for building small synthetic inputs and comparing results."""

import csv
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txmetrics import crosscheck
from txmetrics.schema import RAW_FIELDS
from txmetrics.sources import ledger
from txmetrics.sources.tables import SCHEMAS
from txmetrics.sources.topic import RECORD_SCHEMA

HEADER = ",".join(RAW_FIELDS)
NOON = datetime(2009, 1, 10, 12)

_DEFAULT_PAYMENT = "1/10/09 12:00,chip,10,Visa,Ann,Madrid,11,till,40.4,-3.7,Cinema"


def _to_arrow_table(rows, schema: str) -> pa.Table:
    """Convert rows to an Arrow table, treating naive timestamps as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_payment(**overrides) -> tuple:
    """Return the eleven fields of a valid payment, with any overrides applied."""
    return tuple(
        (dict(zip(RAW_FIELDS, _DEFAULT_PAYMENT.split(","))) | overrides).values()
    )


def make_message(**overrides) -> str:
    return ",".join(map(str, make_payment(**overrides)))


def make_export_df(spark: SparkSession, **payments_by_file) -> DataFrame:
    """Create an export DataFrame from lists of payments keyed by file name."""
    rows = [
        (file_name, line_no, *fields)
        for file_name, payments in payments_by_file.items()
        for line_no, fields in enumerate(payments, start=1)
    ]
    return create_df(spark, rows, SCHEMAS["card_export"])


def read_partner_rows(data_dir: str) -> pa.Table:
    """Parse the `partner_csv` table into export rows with Python's CSV reader, skipping headers."""
    lines = pq.read_table(f"{data_dir}/partner_csv.parquet").sort_by("line_no")
    headers, rows = {}, []
    for file_name, line_no, line in collect_rows(lines):
        if line not in (headers.setdefault(file_name, line), ""):
            rows.append((file_name, line_no, *next(csv.reader([line]))))
    return _to_arrow_table(rows, SCHEMAS["card_export"])


def make_raw_ledger_df(spark: SparkSession, *entries: dict) -> DataFrame:
    """Create a raw ledger DataFrame where each entry overrides fields of a default transaction."""
    defaults = dict(
        ts=NOON,
        customer="Ann",
        amount=10.0,
        description="Cinema",
        card="Visa",
        account=11,
    )
    default_geo = dict(latitude=40.4, longitude=-3.7, city="Madrid", country=None)
    rows = [
        (
            entry.get("transaction_id", default_id),
            *(entry.get(name, value) for name, value in defaults.items()),
            entry.get(
                "geo",
                {name: entry.get(name, value) for name, value in default_geo.items()},
            ),
        )
        for default_id, entry in enumerate(entries, start=1)
    ]
    return create_df(spark, rows, SCHEMAS["card_ledger"])


def make_ledger_transactions(spark: SparkSession, *entries: dict) -> DataFrame:
    return ledger.deduplicate_transactions(
        ledger.normalise(make_raw_ledger_df(spark, *entries))
    )


class FakeTopic:
    """A directory-backed fake topic that tests publish records to as Parquet files."""

    def __init__(self, path: Path):
        path.mkdir()
        self.path = str(path)
        self._files = 0
        self._offset = 0

    def send(self, *records) -> None:
        """Write a file of records, each a message or (message, seconds after noon[, partition])."""
        rows = []
        for record in records:
            message, seconds, *partition = (
                record if isinstance(record, tuple) else (record, 0)
            )
            rows.append(
                (
                    *(partition or [0]),
                    self._offset,
                    NOON + timedelta(seconds=seconds),
                    message,
                )
            )
            self._offset += 1
        self.send_table(_to_arrow_table(rows, RECORD_SCHEMA))

    def send_table(self, records: pa.Table) -> None:
        self._files += 1
        staging_path = Path(self.path, f".{self._files}")
        pq.write_table(records, staging_path)
        os.utime(staging_path, (self._files, self._files))
        staging_path.rename(Path(self.path, f"{self._files}.parquet"))


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [_normalise_value(row) for row in table.to_pylist()]


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows from `collect_rows`, sorted with nulls first."""
    return sorted(collect_rows(result), key=_sort_key)


def run_duckdb_query(connection, sql: str) -> pa.Table:
    """Run SQL over the cleaned inputs in DuckDB."""
    return connection.sql(crosscheck.prepend_input_ctes(sql)).to_arrow_table()


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, with a float tolerance only for distances and shares."""
    assert result.columns == expected.column_names
    actual_rows = rows_of(result)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, actual_value, expected_value in zip(
            result.columns, actual_row, expected_row
        ):
            if name in ("distance_km", "running_share") and None not in (
                actual_value,
                expected_value,
            ):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-11, abs_tol=1e-9
                ), actual_row
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def find_connected_components(nodes, edges) -> set[frozenset]:
    """Return the connected components of a small graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
