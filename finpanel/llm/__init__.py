"""Preparation of training text: filtering, deduplication, scans, search and packing."""
