"""Streaming jobs over incoming files. Each can be safely stopped and restarted at any time."""
