"""Jobs: whole units of work over a folder of source tables."""
