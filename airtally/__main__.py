"""Entry point for ``python -m airtally`` and ``spark-submit``."""

from airtally.cli import main

if __name__ == "__main__":
    main()
