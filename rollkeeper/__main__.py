"""CLI entry point. Run with ``python -m rollkeeper``, or pass this file to ``spark-submit``."""

from rollkeeper.cli import main

if __name__ == "__main__":
    main()
