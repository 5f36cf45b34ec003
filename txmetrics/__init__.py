"""Card-payment analytics on Spark: a batch layer, a speed layer and the reports built on them."""

__version__ = "0.1.0"
