"""Clean and reshape events and deliveries for downstream models."""
