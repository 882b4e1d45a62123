"""Streaming versions of the layers and their monitors, for data needed before month-end close.

No stream uses a watermark: deliveries that arrive months late must still be processed, and a
mistyped year must not cause other rows to be dropped as late. State is therefore kept on disk in
RocksDB or in the stored tables.
"""
