"""Reporting jobs for engagement, revenue and outcomes."""
