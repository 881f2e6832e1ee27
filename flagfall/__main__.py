"""Entry point for `python -m flagfall` and `spark-submit`."""

from flagfall.cli import main

if __name__ == "__main__":
    main()
