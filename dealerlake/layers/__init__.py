"""DataFrame transformations for the Bronze, Silver and Gold layers.

The same functions are used for single-month runs, backfills and streaming. Their column
expressions are built once and cached, since building them takes hundreds of JVM calls.
"""
