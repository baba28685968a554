"""playmart: a Spark-native star-schema warehouse for music-streaming listening logs.

Raw JSON listening logs and song files are staged into typed tables, matched against the
song catalog and turned into a song-play fact table with user, song, artist and time
dimensions. Every job is a Spark DataFrame plan, so it runs unchanged from a laptop to a
large cluster.
"""

__all__ = ["runtime", "tables"]
