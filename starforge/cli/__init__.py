"""Command-line interface: `python -m starforge <command>`."""

from starforge.cli.parser import main

__all__ = ["main"]
