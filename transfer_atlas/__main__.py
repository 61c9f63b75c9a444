"""CLI entry point for ``python -m transfer_atlas`` and ``spark-submit``."""

from transfer_atlas.cli import main

if __name__ == "__main__":
    main()
