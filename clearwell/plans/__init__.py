"""Jobs: each reads the source tables of a folder and returns one DataFrame."""
