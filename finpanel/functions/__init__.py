"""Column -> Column helpers built only from Spark SQL built-ins."""

from finpanel.functions.arithmetic import (
    finite_or_null,
    nan_to_null,
    null_skipping_sum,
    ratio_divide,
)
from finpanel.functions.dates import month_key, publication_date

__all__ = [
    "finite_or_null",
    "month_key",
    "nan_to_null",
    "null_skipping_sum",
    "publication_date",
    "ratio_divide",
]
