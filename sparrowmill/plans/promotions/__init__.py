"""Promotion A/B test comparing standard offers (group 0) with tailored offers (group 1)."""
