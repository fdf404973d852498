"""Structured Streaming jobs.

Each ``run`` processes all available data, writes the results and stops; the next one resumes from the
checkpoint. Exports and logs can arrive weeks late and must still be processed, so no job sets a watermark. Each
micro-batch writes under its own batch id, so a replay overwrites its rows instead of duplicating them.
"""
