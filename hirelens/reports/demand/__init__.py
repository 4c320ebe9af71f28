"""Reports on posting volume by time and location."""
