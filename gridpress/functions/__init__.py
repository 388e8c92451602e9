"""Column functions: cell text, escaping, paths, record ids and dates."""

from gridpress.functions.columns import (
    LEGACY_WORKBOOK_MAGIC,
    TABLE_WIDTH_PX,
    WORKBOOK_SUFFIXES,
    cell_text,
    column_width,
    error_reason,
    escape_markup,
    file_name,
    file_stem,
    is_hidden_name,
    is_listed,
    is_workbook_path,
    output_path,
    path_segment,
    record_id,
    site,
    strip_scheme,
    utc_date,
    utc_text,
)

__all__ = [
    "LEGACY_WORKBOOK_MAGIC",
    "TABLE_WIDTH_PX",
    "WORKBOOK_SUFFIXES",
    "cell_text",
    "column_width",
    "error_reason",
    "escape_markup",
    "file_name",
    "file_stem",
    "is_hidden_name",
    "is_listed",
    "is_workbook_path",
    "output_path",
    "path_segment",
    "record_id",
    "site",
    "strip_scheme",
    "utc_date",
    "utc_text",
]
