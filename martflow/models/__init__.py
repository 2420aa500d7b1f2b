"""Staging views, marts and reports, implemented as DataFrame transformations."""
