"""DataFrame operators that Spark does not provide. All are exact and tolerate heavy key skew."""
