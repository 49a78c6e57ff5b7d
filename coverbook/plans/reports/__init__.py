"""Reports on coverage, employers and provinces."""
