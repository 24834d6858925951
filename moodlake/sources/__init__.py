"""Scans of landed tables, event files, images and label files."""
