"""DataFrame-to-DataFrame jobs, grouped by the data they work on."""
