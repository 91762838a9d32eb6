"""Data sources and sinks: data folders, exports, databases and file shares."""
