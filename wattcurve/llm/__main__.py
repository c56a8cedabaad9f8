"""Entry point for ``python -m wattcurve.llm`` and ``spark-submit``."""

from wattcurve.llm.cli import main

if __name__ == "__main__":
    main()
