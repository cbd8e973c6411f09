"""Ready-to-run jobs: each reads the tables from a folder and returns one DataFrame."""
