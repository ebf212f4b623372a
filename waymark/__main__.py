"""CLI entry point for ``python -m waymark`` and ``spark-submit waymark/__main__.py``."""

from waymark.cli import main

if __name__ == "__main__":
    main()
