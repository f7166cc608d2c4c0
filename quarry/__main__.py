"""``python -m quarry <command> ...`` runs the command line of ``quarry.cli``."""

from quarry.cli import main

main()
