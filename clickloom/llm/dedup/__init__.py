"""Find near duplicates using SimHash fingerprints and vantage-point trees."""
