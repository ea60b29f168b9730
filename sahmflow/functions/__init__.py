"""Column expressions: Jalali calendar, minute keys, ids and text cleaning."""

from sahmflow.functions.calendar import (age_days, day_key, day_number,
                                         day_number_of_text, epoch_day, from_date,
                                         from_epoch_day, is_valid_day,
                                         month_key, week_start_key)
from sahmflow.functions.ids import bucket_of, trade_id
from sahmflow.functions.text import strip_ascii_whitespace
from sahmflow.functions.timekeys import (day_of_key, key_fields, minute_key,
                                         nominal_minutes)

__all__ = [
    "age_days", "bucket_of", "day_key", "day_number", "day_number_of_text",
    "day_of_key", "epoch_day", "from_date", "from_epoch_day", "is_valid_day", "key_fields",
    "minute_key", "month_key", "nominal_minutes", "strip_ascii_whitespace",
    "trade_id", "week_start_key",
]
