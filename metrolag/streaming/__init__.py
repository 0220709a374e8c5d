"""Tables updated incrementally by Structured Streaming as new files arrive."""
