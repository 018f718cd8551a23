"""Readers for landed inputs, and sources that transform them into usage rows."""
