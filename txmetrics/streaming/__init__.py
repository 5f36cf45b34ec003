"""The speed layer: per-batch metrics and stateful streaming jobs."""
