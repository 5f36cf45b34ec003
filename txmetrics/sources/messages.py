"""Parse topic records into transactions. Supports both streaming and batch DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import parsing, text
from txmetrics.functions.categories import STANDARD_RULES
from txmetrics.schema import RAW_FIELDS
from txmetrics.sources import payments

LINEAGE_COLUMNS = ("partition_id", "record_offset", "arrived_at")

# Pack the partition (15 bits) and offset (48 bits) into an id; use a negative hash if out of range.
_ID_SQL = """
    if(shiftright(partition_id, 15) = 0 AND shiftright(record_offset, 48) = 0,
       shiftleft(partition_id, 48) + record_offset,
       xxhash64(partition_id, record_offset) | shiftleft(1L, 63))"""

_FAULT_SQL = f"""
    CASE WHEN is_complete THEN {payments.FIRST_FAULT_SQL}
         WHEN {text.trim_sql("message")} <> '' THEN 'short'
         ELSE 'empty' END"""

_ERROR_MESSAGE_SQL = """format_string('invalid message (%s) in partition %d at offset %d',
    fault, partition_id, record_offset)"""


def transactions(
    records: DataFrame,
    strict: bool = False,
    rules: Mapping[str, str] = STANDARD_RULES,
    origin: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Parse each valid record into a transaction, passing through the `origin` columns.

    Empty strings are preserved. Invalid records are dropped, or fail the job if `strict` is set.
    """
    valid_df = _validate_records(records, strict).filter(payments.is_valid())
    return payments.to_transactions(valid_df, _ID_SQL, origin, rules)


def screen(
    records: DataFrame, strict: bool = False, rules: Mapping[str, str] = STANDARD_RULES
) -> DataFrame:
    """Parse all records, keeping validation and lineage columns (see `sources.payments`)."""
    passthrough_columns = (*payments.VALIDATION_COLUMNS_SQL, *LINEAGE_COLUMNS)
    return payments.to_transactions(
        _validate_records(records, strict), _ID_SQL, passthrough_columns, rules
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the original invalid records, each with its first validation error as `reason`."""
    return filter_rejected_records(_validate_records(records, strict=False))


def filter_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Like `rejected_records`, but for records that have already been validated."""
    invalid_df = validated_df.filter(~payments.is_valid()).select("raw.*", "fault")
    return invalid_df.selectExpr(*LINEAGE_COLUMNS, "fault AS reason", "message")


def _validate_records(records: DataFrame, strict: bool) -> DataFrame:
    """Split messages on every comma (quotes are literal) and add `fault` and `raw`."""
    num_fields = len(RAW_FIELDS)
    split_df = parsing.with_column_computed_once(
        records, "parts", F.split("message", ",", num_fields + 1)
    )
    field_exprs = (
        parsing.null_to_empty_sql(f"get(parts, {index})") for index in range(num_fields)
    )
    fields_df = split_df.selectExpr(
        *LINEAGE_COLUMNS,
        "message",
        *(f"{expr} AS {name}" for expr, name in zip(field_exprs, RAW_FIELDS)),
        f"get(parts, {num_fields - 1}) IS NOT NULL AS is_complete",
    )
    raw = F.struct(*LINEAGE_COLUMNS, "message")
    validated_df = payments.with_fault(fields_df, _FAULT_SQL).withColumn("raw", raw)
    return (
        payments.fail_where(validated_df, "fault IS NOT NULL", _ERROR_MESSAGE_SQL)
        if strict
        else validated_df
    )
