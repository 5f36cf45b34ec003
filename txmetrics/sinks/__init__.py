"""Sinks that allow an interrupted job to be rerun safely.

No sink overwrites data. Those that expire old versions delete only what they wrote in this run.
"""
