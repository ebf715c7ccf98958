"""Column helpers: ``Column -> Column`` expressions built from Spark built-ins."""

from stationlab.functions.numeric import NUMBER_PATTERN, coerce_numeric, is_numeric, is_suspect
from stationlab.functions.dates import (
    DATE_PATTERN, checked_date, day_name, is_weekend, month_key, observed_at, year_of,
)
from stationlab.functions.text import (
    decode_url_name, python_str_literal, shortest_double_text, url_file_name,
)
from stationlab.functions.csv import csv_cells, csv_cell_count, strip_line

__all__ = [
    "NUMBER_PATTERN", "coerce_numeric", "is_numeric", "is_suspect",
    "DATE_PATTERN", "checked_date", "day_name", "is_weekend", "month_key", "observed_at", "year_of",
    "decode_url_name", "python_str_literal", "shortest_double_text", "url_file_name",
    "csv_cells", "csv_cell_count", "strip_line",
]
