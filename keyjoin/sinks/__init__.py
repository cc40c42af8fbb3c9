"""Writers: safe truncate-and-load, upsert, incremental keyed load, text export."""

from keyjoin.sinks.table import incremental_load, truncate_load, upsert
from keyjoin.sinks.text import export_lines, export_lines_by

__all__ = ["export_lines", "export_lines_by", "incremental_load", "truncate_load", "upsert"]
