"""Whole queries and jobs, each taking a session and the folder of input tables."""
