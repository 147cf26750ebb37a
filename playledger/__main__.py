"""CLI entry point. Run `python -m playledger`, or pass this file to `spark-submit`."""

from playledger.cli import main

if __name__ == "__main__":
    main()
