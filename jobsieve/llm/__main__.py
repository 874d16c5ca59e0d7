"""Entry point for running a corpus operator with ``python -m jobsieve.llm`` or spark-submit."""

from jobsieve.llm.cli import main

if __name__ == "__main__":
    main()
