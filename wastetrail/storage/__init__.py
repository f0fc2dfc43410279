"""Storage for job outputs and intermediate data. Published files are never deleted or overwritten."""
