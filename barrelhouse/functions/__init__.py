"""Column expressions: each takes and returns a ``Column`` and stays inside codegen."""

from barrelhouse.functions.dates import (
    date_parts,
    make_date_strict,
    parse_us_date,
    weekday_one_based,
    weekday_zero_based,
)
from barrelhouse.functions.money import MONEY_PATTERN, is_valid_money, parse_money
from barrelhouse.functions.numeric import per_capita, round_half_up_int, safe_ratio, to_int_strict
from barrelhouse.functions.text import (
    check_width,
    remove_word,
    strip_suffix,
    take_right,
    zero_pad,
)

__all__ = [
    "MONEY_PATTERN", "is_valid_money", "parse_money",
    "parse_us_date", "make_date_strict", "date_parts", "weekday_zero_based", "weekday_one_based",
    "per_capita", "safe_ratio", "round_half_up_int", "to_int_strict",
    "strip_suffix", "take_right", "remove_word", "zero_pad", "check_width",
]
