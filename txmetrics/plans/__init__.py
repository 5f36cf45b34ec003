"""Additional reports beyond the seven core metrics.

Each report takes transactions with flattened location columns and one row per payment, as returned
by `sources.ledger`, or by `schema.flatten_geo` applied to a table stored by either layer.
"""
