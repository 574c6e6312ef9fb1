"""State that persists across runs: added listings, loaded uploads, accounts and models.

Batch and streaming jobs share these classes. Each change commits a new version of a
:class:`~rooftally.sources.outputs.VersionedOutput`, so changes are atomic and stored rows are immutable.
"""
