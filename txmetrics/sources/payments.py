"""Parse the eleven string fields of a raw payment into a typed transaction, for both layers.

Jobs that need both valid and invalid rows validate the input without filtering it: every row gets
`fault` and the transaction columns, and invalid rows also keep their original columns in `raw`.
Once that is persisted, `filter_valid` and `filter_rejected` split it without rereading the source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import geo, parsing, text
from txmetrics.functions.categories import categorise
from txmetrics.schema import GEO_FIELDS, TRANSACTION_COLUMNS

NUMBER_FIELDS = {
    "amount": parsing.FINITE_NUMBER,
    "account": parsing.WHOLE_NUMBER,
    "latitude": parsing.FINITE_NUMBER,
    "longitude": parsing.FINITE_NUMBER,
}
TEXT_FIELDS = ("customer", "description", "card", "city")

# Fields to validate, in error reporting order.
VALIDATED_FIELDS = {"transaction_date": parsing.PAYMENT_TIME} | NUMBER_FIELDS

_FAULT_CONDITIONS = {
    name: f"NOT {field_type.is_well_formed_sql(name)}"
    for name, field_type in VALIDATED_FIELDS.items()
}
_FAULT_CASES = " ".join(
    f"WHEN {condition} THEN '{name}'" for name, condition in _FAULT_CONDITIONS.items()
)

# The name of the first malformed field (null for a valid row) and the number of malformed fields.
FIRST_FAULT_SQL = f"CASE {_FAULT_CASES} END"
FAULT_COUNT_SQL = " + ".join(
    f"int({condition})" for condition in _FAULT_CONDITIONS.values()
)

# Validation columns selected alongside the transaction columns.
VALIDATION_COLUMNS_SQL = ("fault", "if(fault IS NULL, NULL, raw) AS raw")


def with_fault(df: DataFrame, fault_sql: str = FIRST_FAULT_SQL) -> DataFrame:
    """Add a `fault` column that is evaluated once per row, however often it is referenced."""
    return parsing.with_column_computed_once(df, "fault", F.expr(fault_sql))


def fail_where(
    validated_df: DataFrame, condition_sql: str, error_message_sql: str
) -> DataFrame:
    """Fail the job on the first row matching the condition, even if a later filter drops it."""
    fault_or_raise_sql = f"if({condition_sql}, raise_error({error_message_sql}), fault)"
    return validated_df.withColumn(
        "fault", parsing.block_filter_pushdown(fault_or_raise_sql)
    )


def is_valid() -> Column:
    """Return a predicate that is true when `fault` is null."""
    return F.isnull("fault")


def to_transactions(
    validated_df: DataFrame,
    id_sql: str,
    passthrough_columns: Sequence[str],
    rules: Mapping[str, str],
    normalise_sql: Callable[[str], str] = text.normalise_sql,
) -> DataFrame:
    """Cast, normalise and categorise raw payments, placing `passthrough_columns` first.

    The input must have a `fault` column; `ts` is null wherever it is set. No other transaction
    column depends on `fault`, so filters on amount or category are pushed below validation.
    """
    typed_df = validated_df.selectExpr(
        *passthrough_columns,
        f"{id_sql} AS transaction_id",
        f"if(fault IS NULL, {parsing.PAYMENT_TIME.value_sql('transaction_date')}, NULL) AS ts",
        *(
            f"{field_type.value_sql(name)} AS {name}"
            for name, field_type in NUMBER_FIELDS.items()
        ),
        *(f"{normalise_sql(name)} AS {name}" for name in TEXT_FIELDS),
        f"'{geo.UNKNOWN_COUNTRY}' AS country",
    )
    derived_columns = {
        "category": categorise(typed_df["description"], rules),
        "geo": F.expr(f"struct({', '.join(GEO_FIELDS)})"),
    }
    return typed_df.withColumns(derived_columns).selectExpr(
        *passthrough_columns, *TRANSACTION_COLUMNS
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid transactions without the validation columns."""
    return validated_df.filter(is_valid()).drop("fault", "raw")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original input columns."""
    return validated_df.filter(~is_valid()).select("raw.*")
