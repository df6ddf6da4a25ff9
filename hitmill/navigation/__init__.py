"""Clickstream analysis of navigation paths and the page graph derived from them."""
