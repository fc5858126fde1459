"""Feed specs, readers of raw feed files and of the feed tables."""
