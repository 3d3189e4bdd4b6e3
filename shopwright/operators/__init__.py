"""Reusable DataFrame operators: deduplication by a total order, lookup and
point-in-time joins, Type 2 history, data-quality checks, sketches, sessionization
and graph components."""
