"""Run the corpus commands as ``python -m trackfence.llm``."""

from trackfence.llm.cli import main

if __name__ == "__main__":
    main()
