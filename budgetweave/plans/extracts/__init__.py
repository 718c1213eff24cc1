"""Extracts from databases, cubes and user-supplied SQL."""
