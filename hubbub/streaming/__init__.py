"""Structured Streaming applications. Each resumes from its checkpoint on restart."""
