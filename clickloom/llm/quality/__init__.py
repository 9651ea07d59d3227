"""Evaluate document quality with line-based rules and a word n-gram classifier."""
