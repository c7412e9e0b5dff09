"""CLI entry point for ``python -m hubbub`` and ``spark-submit``."""

from hubbub.cli import main

if __name__ == "__main__":
    main()
