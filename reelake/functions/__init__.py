"""Column-level helpers built only from `pyspark.sql.functions`, so they stay inside codegen."""

from reelake.functions.dates import calendar_columns, yyyymmdd_key
from reelake.functions.numeric import half_up_percent, half_up_ratio
from reelake.functions.text import (
    BLANKS,
    clean_title,
    digits_to_int,
    digits_to_long,
    iso_date,
    strip_blanks,
)

__all__ = [
    "BLANKS",
    "calendar_columns",
    "clean_title",
    "digits_to_int",
    "digits_to_long",
    "half_up_percent",
    "half_up_ratio",
    "iso_date",
    "strip_blanks",
    "yyyymmdd_key",
]
