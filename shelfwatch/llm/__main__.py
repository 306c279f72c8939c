"""Corpus CLI entry point for `python -m shelfwatch.llm` and spark-submit."""

from shelfwatch.llm.cli import main

if __name__ == "__main__":
    main()
