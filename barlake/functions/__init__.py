"""Column expressions: strict dates, storage layout, and vendor-reply parsing."""

from barlake.functions.body import body_class, parse_body, typed_bars
from barlake.functions.layout import (
    is_parquet_file,
    minutes_in_month,
    month_age,
    month_local_path,
    month_object_key,
    parse_month_path,
)

__all__ = [
    "body_class",
    "parse_body",
    "typed_bars",
    "is_parquet_file",
    "minutes_in_month",
    "month_age",
    "month_local_path",
    "month_object_key",
    "parse_month_path",
]
