"""Column-level building blocks: pure expressions that stay inside codegen."""

from tillsight.functions.calendar import calendar_columns
from tillsight.functions.dates import parse_invoice_ts
from tillsight.functions.text import UNICODE_WHITESPACE, strip_unicode

__all__ = ["UNICODE_WHITESPACE", "calendar_columns", "parse_invoice_ts", "strip_unicode"]
