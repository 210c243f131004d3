"""Typed scans of stored tables and parsers for landed API pages."""
