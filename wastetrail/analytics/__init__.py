"""Chemical flow analysis, exposure scenarios, inventories, drift and site networks."""
