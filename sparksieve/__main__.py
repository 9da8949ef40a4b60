"""Entry point for ``python -m sparksieve`` and ``spark-submit``."""

from sparksieve.cli import main

if __name__ == "__main__":
    main()
