"""Detect licence statements with ordered signature rules."""
