"""Entry point for running a corpus report with `python -m ledgerline.llm` or spark-submit."""

from ledgerline.llm.cli import main

if __name__ == "__main__":
    main()
