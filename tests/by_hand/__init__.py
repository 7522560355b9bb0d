"""Naive reference implementations of jobs SQL cannot express, sharing no code with the library."""
