"""Write pages into sharded WARC archives (ISO 28500, version 1.1), and read them back."""
