"""Run as `python -m stockwarden`, or pass this file to `spark-submit`."""

from stockwarden.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
