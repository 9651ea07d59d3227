"""Find benchmark passages in training documents with suffix arrays, and drop contaminated documents."""
