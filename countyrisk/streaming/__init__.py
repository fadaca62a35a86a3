"""The incremental outage pipeline on Structured Streaming and its
one-call refresh."""
