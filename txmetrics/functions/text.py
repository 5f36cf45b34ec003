"""Text normalisation for names, cities, cards and descriptions. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for text missing from a source file.
MISSING = "NULL"

_PADDING = f"string(x'{bytes(range(0x21)).hex()}')"


def trim_sql(column: str) -> str:
    """Return SQL that strips characters up to U+0020 from both ends; `trim` only strips spaces."""
    # Most values have no padding, and checking both ends is much cheaper than trimming.
    is_unpadded = f"{column} >= '!' AND substring(binary({column}), -1) > x'20'"
    return f"if({is_unpadded}, {column}, btrim({column}, {_PADDING}))"


def normalise_sql(column: str) -> str:
    """Return SQL that trims and upper-cases, preserving accents, inner spaces and nulls."""
    return f"upper({trim_sql(column)})"


def normalise(column: str) -> Column:
    """Return `normalise_sql` as a column expression."""
    return F.expr(normalise_sql(column))


def is_blank(column: str) -> Column:
    """Check whether a column is null or empty after trimming."""
    return F.expr(f"coalesce({trim_sql(column)}, '') = ''")


def all_non_empty(*columns: str) -> Column:
    """Check that none of the columns is null or empty."""
    return F.expr(" AND ".join(f"coalesce({column}, '') <> ''" for column in columns))


def fill_missing(column: str) -> Column:
    """Replace nulls and empty strings with the `MISSING` placeholder."""
    return F.expr(f"if({column} <> '', {column}, '{MISSING}')")


def bounded_edit_distance(
    left: Column | str, right: Column | str, max_distance: int
) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_distance`."""
    return F.nullif(F.levenshtein(left, right, max_distance), F.lit(-1))
