"""Whole jobs.  Each function takes a session and a data set folder, reads
the tables it needs from there, and returns its result as a DataFrame."""
