"""Column builders: label rules, UTC time helpers and the default label tables."""

from tagloom.functions import labels
from tagloom.functions.rules import code_map, first_match, lower_ladder, upper_ladder
from tagloom.functions.times import (
    as_date,
    epoch_seconds,
    strict_date,
    utc_date,
    utc_date_of_epoch,
    utc_hour,
    utc_midnight,
    utc_text,
)

__all__ = [
    "labels",
    "code_map",
    "first_match",
    "lower_ladder",
    "upper_ladder",
    "as_date",
    "epoch_seconds",
    "strict_date",
    "utc_date",
    "utc_date_of_epoch",
    "utc_hour",
    "utc_midnight",
    "utc_text",
]
