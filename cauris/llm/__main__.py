"""Run a corpus job from the command line: python -m cauris.llm JOB DATA_DIR."""

import sys

from cauris.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
