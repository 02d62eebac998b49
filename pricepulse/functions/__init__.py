"""Column-level helpers: time parsing and formatting, rounding, JSON fields."""
