"""Structured Streaming jobs that update results incrementally as quotes, scores and files arrive."""
