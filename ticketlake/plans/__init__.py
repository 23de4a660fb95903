"""Batch jobs that read and write the tables of an environment."""
