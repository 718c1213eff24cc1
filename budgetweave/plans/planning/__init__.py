"""Budget plan analysis and adjustment jobs."""
