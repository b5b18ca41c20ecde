"""Table readers, atomic table writers and incremental loaders."""
