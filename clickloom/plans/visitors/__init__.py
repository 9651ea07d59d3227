"""Cross-session analysis of visitors and accounts."""
