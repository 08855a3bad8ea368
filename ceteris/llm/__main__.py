"""Run a corpus job from the command line: ``python -m ceteris.llm JOB DATA_DIR [options]``."""

import sys

from ceteris.cli import main
from ceteris.llm.jobs import get_all_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_all_jobs()))
