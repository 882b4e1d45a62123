"""Entry point for ``python -m dealerlake`` and for ``spark-submit``."""

from dealerlake.cli import main

if __name__ == "__main__":
    main()
