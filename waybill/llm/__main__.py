"""Command-line interface: ``python -m waybill.llm JOB SOURCE_DIR [--save DIR] [options]``."""

from waybill.cli import find_jobs_in_modules, main
from waybill.llm import jobs

if __name__ == "__main__":
    main(
        jobs={
            name: job
            for name, job in find_jobs_in_modules(jobs).items()
            if job is not jobs.read
        }
    )
