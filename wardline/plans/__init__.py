"""The admission feed specification, its jobs, table storage and named reports."""
