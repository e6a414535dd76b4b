"""Reports end to end: from a log directory (or a folder of catalog tables) to the answer."""
