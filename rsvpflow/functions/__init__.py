"""Column expressions used across the library."""

from rsvpflow.functions.json_text import (
    decode_utf8,
    feed_line_status,
    is_json_object_text,
    is_json_text,
    log_value_status,
    strip_json_whitespace,
)
from rsvpflow.functions.time import event_time, rsvp_time, window_bounds
from rsvpflow.functions.topics import join_topics, split_topics, topic_names

__all__ = [
    "decode_utf8",
    "event_time",
    "feed_line_status",
    "is_json_object_text",
    "is_json_text",
    "join_topics",
    "log_value_status",
    "rsvp_time",
    "split_topics",
    "strip_json_whitespace",
    "topic_names",
    "window_bounds",
]
