"""Column expressions used by the operators and the payments rules."""

from farthing.functions.clock import (
    as_utc,
    load_timestamp,
    minute_text,
    run_clock,
    time_text,
    utc_instant,
    utc_wall,
    wall_floor,
    wall_literal,
)
from farthing.functions.money import exact, num, one_if_null, to_cents, to_money, zero_if_null
from farthing.functions.text import all_present, joined_text, json_member_text, row_key, surrogate_key

__all__ = [
    "all_present",
    "as_utc",
    "exact",
    "joined_text",
    "json_member_text",
    "load_timestamp",
    "minute_text",
    "num",
    "one_if_null",
    "row_key",
    "run_clock",
    "surrogate_key",
    "time_text",
    "to_cents",
    "to_money",
    "utc_instant",
    "utc_wall",
    "wall_floor",
    "wall_literal",
    "zero_if_null",
]
