"""Entry point for `python -m slipbook` and for spark-submit."""

from slipbook.cli import main

if __name__ == "__main__":
    main()
