"""Audits of the inputs, the mapping and the report's rules."""
