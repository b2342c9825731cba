"""Operators that prepare a text corpus for training language models.

Nothing else in Tillstone depends on this package. See ``README.md`` in this directory for an overview.
"""
