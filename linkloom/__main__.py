"""Entry point for ``python -m linkloom`` and ``spark-submit``."""

from linkloom.cli import main

if __name__ == "__main__":
    main()
