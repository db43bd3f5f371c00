"""CLI entry point for ``python -m mixlake`` and ``spark-submit``."""

from mixlake.cli import main

if __name__ == "__main__":
    main()
