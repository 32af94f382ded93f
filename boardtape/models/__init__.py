"""Models fitted to the daily table and to message text."""
