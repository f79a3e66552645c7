"""Reusable DataFrame operators: ranking, row numbering, session transitions,
joins and set operations, aggregates, data layout and key-value state."""
