"""Command-line interface. For usage, run ``python -m shoptrail COMMAND --help``."""
