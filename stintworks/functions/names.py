"""Conversions between event names and their telemetry directory names."""

from __future__ import annotations


def to_folder_name(event_name: str) -> str:
    """Replace spaces and slashes in an event name with underscores."""
    return f"replace(replace({event_name}, ' ', '_'), '/', '_')"


def restore_event_name(event_dir: str) -> str:
    """Approximate the event name. Slashes and underscores are lost, so use the directory name as the join key."""
    return f"replace({event_dir}, '_', ' ')"


def percent_decode(path: str) -> str:
    """Decode ``%`` escapes in a path, preserving plus signs."""
    return f"url_decode(replace({path}, '+', '%2B'))"


def decode_partition_value(encoded_value: str) -> str:
    """Decode the value of a Spark ``key=value`` partition directory. The null partition becomes an empty string."""
    return f"if({encoded_value} = '__HIVE_DEFAULT_PARTITION__', '', {percent_decode(encoded_value)})"
