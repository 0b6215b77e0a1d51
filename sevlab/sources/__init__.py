"""Readers for the report tables and delivered CSV report files."""
