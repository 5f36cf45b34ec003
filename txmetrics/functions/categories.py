"""Spending categories and the standard categorisation rules."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INSURANCE = "SEGUROS"
LEISURE = "OCIO"
RENTAL = "ARRENDAMIENTO"
UNCATEGORISED = "NNN"
CATEGORIES = (INSURANCE, LEISURE, RENTAL, UNCATEGORISED)

# The bank's standard description-to-category mapping. The first key is misspelt in the bank's
# own rules, so the correctly spelt CAR INSURANCE stays uncategorised.
STANDARD_RULES = {
    "CAR INSURACE": INSURANCE,
    "HOME INSURANCE": INSURANCE,
    "LIFE INSURANCE": INSURANCE,
    "CINEMA": LEISURE,
    "RESTAURANT": LEISURE,
    "SHOPPING MALL": LEISURE,
    "SPORTS": LEISURE,
    "LEASING": RENTAL,
    "RENT": RENTAL,
}


def categorise(
    description: Column, rules: Mapping[str, str] = STANDARD_RULES
) -> Column:
    """Look up the category of a normalised description by exact match."""
    lookup = F.from_json(F.lit(json.dumps(dict(rules))), "map<string, string>")
    return F.coalesce(F.try_element_at(lookup, description), F.lit(UNCATEGORISED))


def is_leisure() -> Column:
    """Return a predicate that matches transactions whose `category` is leisure."""
    return F.col("category") == LEISURE
