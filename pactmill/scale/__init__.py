"""Skew-resistant joins, row numbering and ranking for data with hot keys."""
