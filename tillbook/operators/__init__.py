"""Business logic as DataFrame-to-DataFrame transformations. Operators never publish output."""
