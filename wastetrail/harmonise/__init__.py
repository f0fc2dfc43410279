"""Harmonisation of each register's raw reports into a common record schema."""
