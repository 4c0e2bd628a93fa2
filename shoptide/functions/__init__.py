"""Column expressions shared across jobs: times, windows, money, text."""

from shoptide.functions.time import (
    day_of,
    epoch_ms_to_ts,
    epoch_s_to_ts,
    text_to_ts,
    window_end,
    window_start,
)
from shoptide.functions.money import to_money, to_int
