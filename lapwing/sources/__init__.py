"""Readers for raw and landing data, and table storage."""
