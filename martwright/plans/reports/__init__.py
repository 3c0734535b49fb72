"""Reports for dashboards and analytics."""
