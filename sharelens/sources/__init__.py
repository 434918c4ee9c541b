"""Readers and validators for raw market exports (stacked rows and xlsx workbooks)."""
