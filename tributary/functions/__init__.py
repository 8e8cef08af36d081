"""Column expressions shared by the operators."""

from tributary.functions.text import WORD_PATTERN, words, render_pair
from tributary.functions.records import SIGNED_DECIMAL, parse_sensor_line, list_items
from tributary.functions.timefn import event_time, utc_text, window_starts

__all__ = [
    "WORD_PATTERN",
    "words",
    "render_pair",
    "SIGNED_DECIMAL",
    "parse_sensor_line",
    "list_items",
    "event_time",
    "utc_text",
    "window_starts",
]
