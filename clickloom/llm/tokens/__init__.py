"""Encode, decode and count tokens with published vocabularies."""
