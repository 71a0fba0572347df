"""CLI entry point for ``python -m smeltery`` and ``spark-submit smeltery/__main__.py``."""

from smeltery.cli import main

if __name__ == "__main__":
    main()
