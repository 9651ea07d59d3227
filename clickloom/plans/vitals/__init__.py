"""Web vitals, from raw browser callbacks to percentile reports."""
