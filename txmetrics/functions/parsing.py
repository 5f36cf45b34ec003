"""Validation and parsing of dates and numbers in raw text.

Validation is separate from parsing because every job must validate five fields but most parse only
one or two. The expressions are SQL strings, which reach the JVM in one call; a stream rebuilds them
for every micro-batch. They are also deliberately short: whole-stage codegen emits one Java method
per scan, and the JVM does not JIT-compile methods larger than 8,000 bytes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PADDING = r"[\x00-\x20]*+"
_NON_LEAP_MONTH_DAY = "|".join(
    (
        r"(?:1[0-2]|0?[1-9])/(?:1\d|2[0-8]|0?[1-9])",
        r"(?:1[0-2]|0?[13-9])/(?:29|30)",
        r"(?:1[02]|0?[13578])/31",
    )
)
_MULTIPLE_OF_FOUR = r"(?:[02468][048]|[13579][26])"
_LEAP_DAY = rf"0?2/29/(?:{_MULTIPLE_OF_FOUR}(?:00)?|\d\d(?!00){_MULTIPLE_OF_FOUR})"
_VALID_DATE = rf"(?:(?:{_NON_LEAP_MONTH_DAY})/\d\d(?:\d\d)?|{_LEAP_DAY})"
_VALID_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d"


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many filters use it.

    Catalyst inlines a column's expression into every downstream filter on it, unless the column
    comes from a generator. Filters on other columns are still pushed down to the scan.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def block_filter_pushdown(sql: str) -> Column:
    """Wrap a SQL expression so that filters cannot be pushed below its projection.

    The condition is always true; it only makes Catalyst treat the column as nondeterministic.
    """
    return F.expr(f"if(spark_partition_id() >= 0, {sql}, NULL)")


def null_to_empty_sql(sql: str) -> str:
    """Return SQL that replaces null with ''. Non-nullable fields generate far less code."""
    return f"coalesce({sql}, '')"


@dataclass(frozen=True)
class FieldType:
    """SQL templates to validate and parse a field type, with `{0}` as the column placeholder."""

    check: str
    conversion: str

    def is_well_formed_sql(self, column: str) -> str:
        """Return SQL that checks whether a column is well-formed, ignoring padding; never null."""
        return f"coalesce({self.check.format(column)}, false)"

    def value_sql(self, column: str) -> str:
        """Return SQL that parses well-formed text. Only timestamp parsing can raise an error."""
        return self.conversion.format(column)


# A UTC timestamp formatted as month/day/year hour:minute, where a two-digit year means 20yy.
PAYMENT_TIME = FieldType(
    check=rf"{{0}} RLIKE r'^{_PADDING}{_VALID_DATE} {_VALID_TIME}{_PADDING}\z'",
    conversion="""timestamp_seconds(
        86400L * unix_date(make_date(
            int(lpad(substring_index(substring_index({0}, '/', -1), ' ', 1), 4, '20')),
            int(substring_index({0}, '/', 1)),
            int(substring_index(substring_index({0}, '/', 2), '/', -1))))
        + 3600 * int(substring_index(substring_index({0}, ':', 1), ' ', -1))
        + 60 * int(substring_index({0}, ':', -1)))""",
)

# The cast alone would also accept Java numeric literals, such as `1d`, `2f` or `0x1p3`.
FINITE_NUMBER = FieldType(
    check="""abs(try_cast({0} AS double)) < double('infinity')
        AND {0} NOT LIKE ALL ('%d%', '%D%', '%f%', '%F%', '%x%', '%X%')""",
    conversion="try_cast({0} AS double)",
)

# The cast alone would also treat the DEL character as padding.
WHOLE_NUMBER = FieldType(
    check="try_cast({0} AS bigint) IS NOT NULL AND NOT contains({0}, char(127))",
    conversion="try_cast({0} AS bigint)",
)
