"""CLI entry point for ``python -m daybars`` and ``spark-submit``."""

from daybars.cli import main

if __name__ == "__main__":
    main()
