"""The daily pipeline that refreshes the live mart from snapshot files."""
