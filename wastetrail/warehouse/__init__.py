"""Build, validate, load and export the 14 tables of the normalised database."""
