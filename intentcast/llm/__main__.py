"""CLI entry point: `python -m intentcast.llm <job> <data directory> [options]`."""

from intentcast.cli import main
from intentcast.llm.jobs import JOBS

main(offered={job.__name__: job for job in JOBS})
