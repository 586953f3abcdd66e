"""Reports over the log, the live view, the current table and the history table.

Tables are keyed by database, schema and table name, using exact, null-safe comparison. Reports on raw statistics
use the names as logged; reports that join to a stored table first truncate them to the stored length.
"""
