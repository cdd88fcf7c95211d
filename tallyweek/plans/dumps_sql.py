"""DuckDB SQL equivalents of the ``dumps`` jobs that do not require XML parsing."""

from tallyweek.operators.exports_sql import EXPORTED_EVENTS

LOADED_EVENTS_SQL = f"SELECT * EXCLUDE (week_id) FROM {EXPORTED_EVENTS}"
