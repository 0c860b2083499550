"""Column -> Column expressions used across the jobs."""

from .dates import (EXPORT_TIME_PATTERN, month_start, parse_timestamp, sla_flag, try_parse_timestamp,
                    week_start, working_days)
from .text import (MISSING_TOKENS, blank_missing, clean_name, cluster_key, is_answered, map_lookup,
                   merge_text, name_stem, normalize_postcode, null_if_missing, number_parts, remap_key,
                   squash_name, strip_space, truncate_text)

__all__ = [
    "EXPORT_TIME_PATTERN", "MISSING_TOKENS", "blank_missing", "clean_name", "cluster_key", "is_answered",
    "map_lookup", "merge_text", "month_start", "name_stem", "normalize_postcode", "null_if_missing",
    "number_parts", "parse_timestamp", "remap_key", "sla_flag", "squash_name", "strip_space",
    "truncate_text", "try_parse_timestamp", "week_start", "working_days",
]
