"""Readers for a study's tables and raw files, and writers for results."""
