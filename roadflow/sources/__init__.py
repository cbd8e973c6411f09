"""Readers and writers for the tables, the trajectory CSV and the position topic."""
