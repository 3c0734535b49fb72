"""Data quality checks for the shop. A `check_...` job returns failing rows; a suite returns one status per check."""
