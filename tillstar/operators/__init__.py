"""Reusable DataFrame operators for loads and reports."""
