"""Streaming jobs that incrementally update stored tables as files arrive.

Rows may be late, duplicated or out of order, so no job uses a watermark. Each keeps only the state
needed to make its result independent of micro-batch boundaries.
"""
