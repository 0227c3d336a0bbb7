"""Whole jobs: compositions of operators that read inputs and write results."""
