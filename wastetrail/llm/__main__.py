"""CLI entry point for the corpus jobs: python -m wastetrail.llm JOB DATA_DIR [options]."""

from wastetrail.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
