"""Command-line interface with one command per job, taking sources and destinations as arguments."""
