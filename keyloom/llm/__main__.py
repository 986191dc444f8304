"""``python -m keyloom.llm``: CLI entry point for the corpus jobs and queries."""

import sys

from keyloom.cli import build_parser, main
from keyloom.llm import jobs, queries

if __name__ == "__main__":
    sys.exit(main(parser=build_parser(jobs, queries)))
