"""Writers for the event table, quarantine, retention, profiles and the kv layout."""

from soundtrail.sinks.writers import (
    path_exists,
    remove_own_folder,
    replace_day,
    replace_days,
    write_by_keys,
)

__all__ = ["path_exists", "remove_own_folder", "replace_day", "replace_days", "write_by_keys"]
