"""Structured Streaming jobs.

Records may arrive arbitrarily late and must not be dropped, so no job sets a watermark. State is
stored in warehouse tables, and every micro-batch handler is safe to replay.
"""
