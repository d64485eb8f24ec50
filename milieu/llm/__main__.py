"""Run a corpus job from the command line: ``python -m milieu.llm JOB SOURCE_DIR [options]``."""

from milieu.cli import main
from milieu.llm import jobs

if __name__ == "__main__":
    main(catalogue=jobs)
