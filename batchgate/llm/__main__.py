"""Entry point for ``python -m batchgate.llm``; can also be passed to ``spark-submit``."""

from batchgate.llm.cli import main

if __name__ == "__main__":
    main()
