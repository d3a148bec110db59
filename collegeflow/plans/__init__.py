"""Named jobs over whole input tables: each takes a session and the folder of raw tables."""
