"""Structured Streaming jobs over feeds that arrive in `received_ts` order.

Each module has a `StreamJob` for live use, and a function that replays a stored feed through it.
Results are independent of micro-batch boundaries and restarts.
"""
