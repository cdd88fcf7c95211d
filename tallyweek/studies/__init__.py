"""Analyses of the site's data, implemented as DataFrame transformations.

``users``, ``posts`` and ``events`` are the typed views from ``operators.facts``; ``established`` holds the
user_id of each user to analyze. Each ``*_sql`` module provides DuckDB reference queries that the tests use
to validate the corresponding PySpark module.
"""
