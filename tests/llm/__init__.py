"""Tests for the training corpus preparation operators."""
