"""Readers that bring raw sales data into the raw line schema."""

from tillsight.sources.export import (
    conform_raw,
    read_export_csv,
    read_invoice_lines,
)
from tillsight.sources.uploads import read_uploads

__all__ = [
    "conform_raw",
    "read_export_csv",
    "read_invoice_lines",
    "read_uploads",
]
