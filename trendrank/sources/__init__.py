"""Event sources: typed tables, log files, message topics, and replays of historical data."""
