"""Read-optimised store layouts, and lookups by time range and by key."""
