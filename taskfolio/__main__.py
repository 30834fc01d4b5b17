"""Entry point for ``python -m taskfolio`` and for ``spark-submit``."""

from taskfolio.cli import main

if __name__ == "__main__":
    main()
