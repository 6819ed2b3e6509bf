"""Streaming queries that update tables as files arrive in a landing directory.

The queries use no watermarks, because revisions can arrive arbitrarily late and must still be applied. State is
kept in tables rather than in a state store, which would grow without bound. Each micro-batch reads only the day
partitions it affects.
"""
