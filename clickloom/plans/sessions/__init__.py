"""The sessions table, its maintenance jobs and its downstream reports."""
