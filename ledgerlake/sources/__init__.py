"""Readers for file exports, dirty uploads, bus messages and remote databases."""
