"""Run one of the corpus jobs: ``python -m starmart.llm JOB ...``."""

from starmart.cli import main
from starmart.jobs import get_module_jobs
from starmart.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
