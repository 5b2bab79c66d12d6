"""Column expressions shared by all maintenance jobs."""

from bulkops.functions.columns import (
    MAX_INSTANT_MICROS,
    MIN_INSTANT_MICROS,
    any_pending,
    convertible,
    epoch_to_timestamp,
    expired,
    fill_target,
    head_text,
    instant,
    micros_between,
    not_expired,
    timestamp_to_epoch,
    utc_text,
    wall_time,
)

__all__ = [
    "MAX_INSTANT_MICROS",
    "MIN_INSTANT_MICROS",
    "any_pending",
    "convertible",
    "epoch_to_timestamp",
    "expired",
    "fill_target",
    "head_text",
    "instant",
    "micros_between",
    "not_expired",
    "timestamp_to_epoch",
    "utc_text",
    "wall_time",
]
