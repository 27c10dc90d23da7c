"""Structured Streaming jobs. None uses a watermark, because events can arrive days late and must not be dropped."""
