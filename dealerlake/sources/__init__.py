"""Readers for source data: report loads, dealer claims and office files."""
