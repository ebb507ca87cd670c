"""Distributed schema constraint checks, and audits for issues that constraints cannot catch."""
