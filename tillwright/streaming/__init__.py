"""Structured Streaming jobs. None uses a watermark, because late sales and changes must never be dropped."""
