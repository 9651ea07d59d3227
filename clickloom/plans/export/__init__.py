"""Load, flatten, clean and profile the raw event export."""
