"""Preparing text for language-model training: scans, labels, duplicates and packing."""
