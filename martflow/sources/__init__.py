"""Data sources: source configuration, input tables, saved API pages and the paginated API."""
