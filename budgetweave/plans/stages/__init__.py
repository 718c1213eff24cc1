"""Standalone jobs for each budget report stage, used to trace a value back to its source."""
