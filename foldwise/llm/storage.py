"""Re-export the storage API that tasks use to open archives."""

from foldwise.sources.storage import SCHEMES, Storage

__all__ = ["SCHEMES", "Storage"]
