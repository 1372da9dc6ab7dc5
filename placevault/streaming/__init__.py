"""Structured Streaming jobs over delivery lines that arrive as files.

No job uses a watermark, because files can arrive days late and no line may be dropped. Each job
produces the same final table regardless of arrival order, batching or restarts.
"""
