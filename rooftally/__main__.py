"""CLI entry point for ``python -m rooftally`` and ``spark-submit rooftally/__main__.py``."""

from rooftally.cli import main

if __name__ == "__main__":
    main()
