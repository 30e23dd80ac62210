"""Entry point for ``python -m stintworks`` and ``spark-submit``."""

from stintworks.cli import main

if __name__ == "__main__":
    main()
