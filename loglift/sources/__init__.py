"""Scans of raw feeds: JSON day folders, topic dumps, escaped text lines, landed tables, topics."""

from loglift.sources.files import (
    FeedMissingError,
    parse_escaped_lines,
    read_day,
    read_escaped_json,
    read_json,
    read_landed,
    read_topic_dump,
)
from loglift.sources.schemas import FEED_DDL

__all__ = ["FEED_DDL", "FeedMissingError", "parse_escaped_lines", "read_day", "read_escaped_json", "read_json",
           "read_landed", "read_topic_dump"]
