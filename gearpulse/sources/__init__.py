"""Input readers and job output tables."""
