"""Checks, audits and monitors that detect and measure data quality issues."""
