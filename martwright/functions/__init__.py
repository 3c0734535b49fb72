"""Column expressions. All use Spark's built-in functions, so they benefit from code generation."""

from martwright.functions.arithmetic import (
    cents_to_units,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from martwright.functions.geo import haversine_distance
from martwright.functions.keys import surrogate_key
from martwright.functions.periods import (
    period_number,
    period_start,
    periods_between,
    shifted,
)
from martwright.functions.text import slugify, slugify_name
from martwright.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "cents_to_units",
    "haversine_distance",
    "period_number",
    "period_start",
    "periods_between",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "shifted",
    "slugify",
    "slugify_name",
    "surrogate_key",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
