"""DataFrame-to-DataFrame operators over ticks, models and daily tables."""
