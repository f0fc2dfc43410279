"""Datasets for the published figures. Rendering is left to external charting tools."""
