"""Run a job configured in a TOML file: `python -m tidemark job.toml launch --chunk-size 1000`."""

import sys

from tidemark.cli import main

if __name__ == "__main__":
    sys.exit(main())
