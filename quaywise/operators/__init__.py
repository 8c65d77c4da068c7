"""Reusable DataFrame operators: row picking, numbering, upserts, checks, profiles."""
