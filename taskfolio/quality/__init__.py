"""Data quality checks for the declared constraints, and accept/reject decisions for loads."""
