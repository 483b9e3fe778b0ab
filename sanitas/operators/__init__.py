"""Reusable DataFrame operators: scope, ordered rules, relational helpers,
integrity checks and map decoding."""
