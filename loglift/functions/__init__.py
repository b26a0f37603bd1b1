"""Column expressions used by the table specs: time text, packed stamps, casts, JSON text."""

from loglift.functions.casts import lenient_long
from loglift.functions.jsontext import decode_record_text, is_json_object, strip_leading_quotes, unescape
from loglift.functions.registry import register_functions
from loglift.functions.timefmt import (
    elapsed_ms,
    epoch_date,
    epoch_seconds,
    epoch_time,
    local_timestamp,
    millis_timestamp,
    truncating_div,
)

__all__ = [
    "decode_record_text", "elapsed_ms", "epoch_date", "epoch_seconds", "epoch_time",
    "is_json_object", "lenient_long", "local_timestamp", "millis_timestamp",
    "register_functions", "strip_leading_quotes", "truncating_div", "unescape",
]
