"""Data sources and sinks: topics, archives, serving stores and versioned tables."""
