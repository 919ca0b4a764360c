"""CLI entry point. Run with ``python -m trackfence`` or pass this file to ``spark-submit``."""

from trackfence.cli import main

if __name__ == "__main__":
    main()
