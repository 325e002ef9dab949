"""Readers and writers for loan tables, score feeds and result tables."""
