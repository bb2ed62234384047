"""Reusable DataFrame operators. Each is a pure function from DataFrames to a
DataFrame, built only from built-in Spark operators so Catalyst can push
filters, prune columns and pick join strategies."""
