"""Tests for the tillstone library."""
