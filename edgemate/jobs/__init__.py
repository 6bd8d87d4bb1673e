"""File-based jobs. Each job writes its output, then logs and returns a report."""
