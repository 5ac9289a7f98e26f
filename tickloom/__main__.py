"""Run ``python -m tickloom --help``, or pass this file to spark-submit."""

from tickloom.cli import main

main()
