"""Audits of the source and star schema for missing, duplicate, late or inconsistent data."""
