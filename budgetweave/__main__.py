"""Run a job from the command line: ``python -m budgetweave <job> --data <folder>``."""

from budgetweave.cli import main

main()
