"""File-based batch jobs, also exposed as subcommands of ``python -m linkloom``."""
