"""CLI entry point for ``python -m sensorframe.llm`` and ``spark-submit``."""

from sensorframe.llm.cli import main

if __name__ == "__main__":
    main()
