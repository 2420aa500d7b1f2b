"""Idempotent batch jobs that read and update warehouse tables."""
