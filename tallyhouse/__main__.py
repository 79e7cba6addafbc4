"""Run a job with `python -m tallyhouse` or `spark-submit`."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
