"""Data quality checks for raw deliveries and their impact on the warehouse."""
