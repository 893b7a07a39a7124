"""Reusable DataFrame operators: guards, identity keys, star builders and analytic building blocks."""
