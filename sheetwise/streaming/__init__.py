"""Incremental jobs on Structured Streaming: landing of sheet files and model-reply scores."""
