"""Entry point for ``python -m streetpulse`` and ``spark-submit``."""

from streetpulse.cli import main

if __name__ == "__main__":
    main()
