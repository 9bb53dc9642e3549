"""Structured Streaming jobs for log events. All jobs recover from a checkpoint without data loss.

Start a job with its input stream and a trigger, such as ``processingTime="30 seconds"`` or ``availableNow=True``.
"""
