"""Entry point for ``python -m sessionweave`` and ``spark-submit``."""

from sessionweave.cli import main

if __name__ == "__main__":
    main()
