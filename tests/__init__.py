"""Test suite for hitmill."""
