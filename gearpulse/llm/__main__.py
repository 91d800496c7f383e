"""Run a single corpus operator on a full table in a data directory."""

from gearpulse.cli import discover_jobs, run_command
from gearpulse.llm import jobs

if __name__ == "__main__":
    run_command("gearpulse.llm", __doc__, discover_jobs(jobs))
