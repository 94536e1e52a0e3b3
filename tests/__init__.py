"""Tests for the tapweave library."""
