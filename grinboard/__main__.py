"""CLI entry point for ``python -m grinboard`` and ``spark-submit``."""

from grinboard.cli import main

if __name__ == "__main__":
    main()
