"""Readers of the raw inputs and the cleaned tables every job reads."""
