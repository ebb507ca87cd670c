"""Drill-down analyses that supplement the monthly reports."""
