"""Writers: snapshots, CSV exports, JSON lines and key lists."""
