"""Entry point for corpus jobs, run with ``python -m tickvane.llm`` or as a spark-submit script."""

from tickvane.llm.cli import main

if __name__ == "__main__":
    main()
