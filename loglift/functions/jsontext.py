"""Text clean-up for JSON records landed as escaped strings.

Some feeds land each record encoded once more as a JSON string: the line is a
quoted, backslash-escaped copy of the object.  Others add stray leading quotes,
or land plain objects.  ``decode_record_text`` turns every such line into the
object's JSON text, and ``is_json_object`` tells whether the result parses as
one JSON object.  Everything is a built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglift.functions.columns import as_column


#: A quote after an even number of backslashes.
BARE_QUOTE = r'(?<!\\)((?:\\\\)*)"'


def trim_whitespace(c) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line ends)."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def strip_leading_quotes(c) -> Column:
    """Remove every leading double quote, but no trailing one."""
    return F.regexp_replace(as_column(c), r'^"+', "")


def unescape(c) -> Column:
    """Undo JSON backslash escapes in the whole text; quotes that are not escaped stay as they are."""
    escaped = F.regexp_replace(as_column(c), BARE_QUOTE, r'$1\\"')
    return F.get_json_object(F.concat(F.lit('"'), escaped, F.lit('"')), "$")


def decode_record_text(c) -> Column:
    """JSON text of a landed line: quoted lines are unwrapped and unescaped."""
    t = trim_whitespace(c)
    body = F.regexp_replace(strip_leading_quotes(t), r'"$', "")
    return F.when(t.startswith('"'), unescape(body)).otherwise(t)


def is_json_object(c) -> Column:
    """True when the whole text is one JSON object; false for junk, NULL and text after the closing brace."""
    text = as_column(c)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    sole_value = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & sole_value, F.lit(False))
