"""Spark-native analytics for music-library snapshots.

The library ingests library snapshots, merges them into artist, album, track and play tables,
reconstructs listening history from each track's last-played time, ranks that history into
playlists under per-album and per-artist caps, and renders M3U or property-list XML documents.
Every job is a DataFrame plan; see README.md for the module map.
"""

__version__ = "0.1.0"
