"""Structured Streaming jobs. No watermarks are used: late-arriving ratings update the results and are never dropped."""
