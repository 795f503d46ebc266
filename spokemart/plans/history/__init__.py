"""Change tracking across loads, preserving the history that upserts overwrite."""
