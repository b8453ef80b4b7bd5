"""Scans and sinks: stored tables, landed responses, versioned state and the outbox."""
