"""Jobs: operators bound to a posting store and a folder of input tables."""
