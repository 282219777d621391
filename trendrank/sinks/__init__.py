"""Output sinks.

Every sink writes to a staging folder and publishes it with a rename, so a failed job leaves no partial output and a
rerun creates no duplicates. Sinks never overwrite files or delete pre-existing ones. Like streaming checkpoints, they
require a single writer at a time and a file system with atomic renames.
"""
