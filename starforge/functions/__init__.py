"""Column expressions used by the operators; all run JVM-side inside whole-stage codegen."""

from starforge.functions.dates import calendar_attributes, load_date
from starforge.functions.measures import clean_measure, coerce_numeric, is_plain_decimal, trim_space
from starforge.functions.text import flag_from_url, split_ticker, strip_code

__all__ = [
    "calendar_attributes",
    "clean_measure",
    "coerce_numeric",
    "flag_from_url",
    "is_plain_decimal",
    "load_date",
    "strip_code",
    "trim_space",
]
