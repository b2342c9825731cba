"""Synthetic feeds of any size, for trying out and load-testing the lakehouse."""
