"""CLI entry point for ``python -m sensorframe`` and ``spark-submit``."""

from sensorframe.cli import main

if __name__ == "__main__":
    main()
