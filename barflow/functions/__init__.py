"""Column-level building blocks: prices, times, JSON messages and CSV lines."""

from barflow.functions.lines import clean_line, is_data_line, line_fields, parse_number, parse_time, symbol_of_file
from barflow.functions.messages import decode_message, message_key, message_value, normalized_fields, payload_fields
from barflow.functions.prices import (
    direction,
    exact,
    exact_mean,
    exact_sum,
    from_epoch_ms,
    round_price,
    to_epoch_ms,
    whole_volume,
)

__all__ = [
    "clean_line", "is_data_line", "line_fields", "parse_number", "parse_time", "symbol_of_file",
    "decode_message", "message_key", "message_value", "normalized_fields", "payload_fields",
    "direction", "exact", "exact_mean", "exact_sum", "from_epoch_ms", "round_price", "to_epoch_ms",
    "whole_volume",
]
