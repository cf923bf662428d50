"""Reports on snapshots, models, runs, keys and topics.

Window functions in this package operate on commit and run metadata, which does not grow with data volume.
"""
