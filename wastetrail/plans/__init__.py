"""Pipeline stages and the full rebuild, as resumable steps that are skipped once complete."""
