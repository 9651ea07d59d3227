"""Page analytics: missing (404) pages and site navigation."""
