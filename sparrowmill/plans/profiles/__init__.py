"""Exploratory data profiling of the raw retail exports."""
