"""Analytics for seasons, careers, laps and pit stops."""
