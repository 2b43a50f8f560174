"""Reading the log and the tables around it, and writing results."""

from authlens.sources.tables import read_lines, read_table, read_text_log

__all__ = [
    "read_lines",
    "read_table",
    "read_text_log",
]
