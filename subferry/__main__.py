"""Entry point for ``python -m subferry``."""

from subferry.cli import main

main()
