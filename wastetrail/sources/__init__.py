"""Read the input tables and extract raw tables from landed downloads."""
