"""Structured Streaming jobs: buffered feed delivery, incremental enrichment
and the daily magnitude panel kept current over a stream of gold rows.

All of them checkpoint their progress, so a restart from the checkpoint
neither loses nor repeats work.  Daily runs and tests use the
``availableNow`` trigger; a long-running deployment uses a processing-time
trigger (60 seconds for feed delivery).
"""
