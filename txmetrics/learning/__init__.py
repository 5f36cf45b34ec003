"""Machine learning models for the ledger, trained on aggregates rather than individual payments."""
