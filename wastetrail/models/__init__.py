"""Models of waste transfer classes and amounts, evaluated on held-out data."""
