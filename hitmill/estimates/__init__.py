"""Approximate aggregations using bounded-size sketches, to avoid the shuffle of exact counts."""
