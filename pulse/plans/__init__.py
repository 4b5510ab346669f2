"""Report assembly: digests, chart series, publishing and the daily jobs."""
