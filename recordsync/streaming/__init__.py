"""Structured Streaming jobs that keep tables up to date as pages, feed rows and responses arrive.

The jobs use no watermarks, because late data must never be dropped. They also need no
state store: the table holds the state, and merges do not depend on arrival order.
"""
