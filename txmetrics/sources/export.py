"""Export rows: the batch layer's input, as `source_file`, `line_no` and the eleven raw fields."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txmetrics.functions import parsing, text
from txmetrics.functions.categories import STANDARD_RULES
from txmetrics.schema import RAW_FIELDS
from txmetrics.sources import payments
from txmetrics.sources.tables import read_table

LINEAGE_COLUMNS = ("source_file", "line_no")

# Matches header rows, which can appear anywhere in concatenated files.
HEADER_SQL = " AND ".join(f"{name} <=> '{name}'" for name in RAW_FIELDS)

_RAW_FIELDS_CSV = ",".join(RAW_FIELDS)
# When no field is null, a single comparison detects headers with far less generated code.
_MALFORMED_SQL = (
    f"fault IS NOT NULL AND concat_ws(',', {_RAW_FIELDS_CSV}) <> '{_RAW_FIELDS_CSV}'"
)
_RAW_VALUE_CASES = " ".join(
    f"WHEN '{name}' THEN raw.{name}" for name in payments.VALIDATED_FIELDS
)
_INVALID_VALUE_SQL = f"CASE fault {_RAW_VALUE_CASES} END"
_ERROR_MESSAGE_SQL = f"""format_string("malformed %s '%s' in %s",
    fault, {_INVALID_VALUE_SQL}, concat_ws(', line ', source_file, line_no))"""

# IDs are deterministic across runs and partitionings. Each file gets its own ID range, since
# per-row hashes would collide across billions of rows.
_ID_SQL = "xxhash64(source_file) ^ line_no"


def read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the `card_export` table."""
    return read_table(spark, data_dir, "card_export")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the `card_export` table as transactions."""
    return transactions(read_rows(spark, data_dir))


def transactions(
    rows: DataFrame,
    strict: bool = False,
    rules: Mapping[str, str] = STANDARD_RULES,
    missing: str = text.MISSING,
) -> DataFrame:
    """Parse valid rows into transactions with lineage columns, filling empty text with `missing`.

    Headers are dropped. Malformed rows are skipped, or fail the job if `strict` is set.
    """
    valid_df = _validate_rows(rows, strict).filter(payments.is_valid())
    text_sql = partial(_normalise_text_sql, missing=missing)
    return payments.to_transactions(valid_df, _ID_SQL, LINEAGE_COLUMNS, rules, text_sql)


def screen(
    rows: DataFrame, strict: bool = False, rules: Mapping[str, str] = STANDARD_RULES
) -> DataFrame:
    """Parse all rows, including invalid ones, and add validation columns; see `sources.payments`."""
    validated_df = _validate_rows(rows, strict)
    return payments.to_transactions(
        validated_df,
        _ID_SQL,
        payments.VALIDATION_COLUMNS_SQL,
        rules,
        _normalise_text_sql,
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the raw malformed rows with their first invalid field and invalid field count."""
    return (
        _validate_rows(rows, strict=False)
        .filter(_MALFORMED_SQL)
        .selectExpr(
            *LINEAGE_COLUMNS,
            "fault AS reason",
            f"{_INVALID_VALUE_SQL} AS raw_value",
            f"{payments.FAULT_COUNT_SQL} AS bad_fields",
            *(f"raw.{name}" for name in RAW_FIELDS),
        )
    )


def _validate_rows(rows: DataFrame, strict: bool) -> DataFrame:
    """Add a `fault` column and a `raw` struct containing the original row."""
    validated_df = payments.with_fault(
        rows.select(*LINEAGE_COLUMNS, *RAW_FIELDS)
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "fault",
        *(f"{parsing.null_to_empty_sql(name)} AS {name}" for name in RAW_FIELDS),
        f"struct({', '.join(LINEAGE_COLUMNS + RAW_FIELDS)}) AS raw",
    )
    # Headers never pass validation, and skipping the header check lets Spark prune unused columns.
    return (
        payments.fail_where(validated_df, _MALFORMED_SQL, _ERROR_MESSAGE_SQL)
        if strict
        else validated_df
    )


def _normalise_text_sql(field: str, missing: str = text.MISSING) -> str:
    return f"if({field} <> '', {text.normalise_sql(field)}, '{missing}')"
