"""Structured Streaming jobs: landing, extracts, the live surcharge and the late-file audit."""
