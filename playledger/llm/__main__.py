"""`python -m playledger.llm` runs one training-data operator on a data directory."""

from playledger.cli import main

if __name__ == "__main__":
    main(modules=["llm.queries"])
