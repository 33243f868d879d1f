"""Queries over a warehouse folder, default arguments and the command-line jobs."""
