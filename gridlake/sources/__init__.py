"""Feed definitions and their sources: dated raw files, the archive and uploads."""
