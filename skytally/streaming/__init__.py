"""Live views of the topics, maintained with Structured Streaming."""
