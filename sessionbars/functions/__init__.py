"""Column expressions: pure ``pyspark.sql.Column`` builders, no actions."""

from sessionbars.functions.columns import (
    BAR_VALUES,
    PRICES,
    invalid_reasons,
    nan_to_null,
    parse_flag,
    spelling_file,
    spelling_provider,
    spelling_universe,
)
from sessionbars.functions.time import (
    epoch_to_timestamp,
    local_date,
    local_time,
    minute_of_day,
)

__all__ = [
    "BAR_VALUES",
    "PRICES",
    "epoch_to_timestamp",
    "invalid_reasons",
    "local_date",
    "local_time",
    "minute_of_day",
    "nan_to_null",
    "parse_flag",
    "spelling_file",
    "spelling_provider",
    "spelling_universe",
]
