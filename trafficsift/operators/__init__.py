"""DataFrame transformations that neither publish output nor reference table names."""
