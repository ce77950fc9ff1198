"""Entry point for `python -m tablekeep.llm` and `spark-submit`."""

from tablekeep.llm.cli import main

if __name__ == "__main__":
    main()
