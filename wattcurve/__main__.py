"""Entry point for ``python -m wattcurve`` and ``spark-submit``."""

from wattcurve.cli import main

if __name__ == "__main__":
    main()
