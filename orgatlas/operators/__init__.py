"""Domain-independent DataFrame operators.

All operators tolerate data skew, where a single key holds a large share of the rows.
"""
