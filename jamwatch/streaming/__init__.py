"""Structured Streaming forms of the jobs: event-time windows with watermarks,
bounded look-back state, and exactly-once sinks."""
