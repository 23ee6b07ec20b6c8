"""Entry point for ``python -m tapehouse``."""

from tapehouse.cli import main

main()
