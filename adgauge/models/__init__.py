"""Models fitted to events. Per-ad and per-viewer state is kept in tables, not in memory."""
