"""Key/count text files: writers and read-back helpers."""

from wordtally.sinks.text import (
    format_counts,
    parse_count_record,
    read_counts,
    route_by_key,
    sort_counts,
    write_category_files,
    write_counts,
    write_routed,
)

__all__ = [
    "format_counts",
    "parse_count_record",
    "read_counts",
    "route_by_key",
    "sort_counts",
    "write_category_files",
    "write_counts",
    "write_routed",
]
