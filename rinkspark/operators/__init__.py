"""Reusable DataFrame operators, independent of the hockey schemas."""
