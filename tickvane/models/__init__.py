"""Classifiers that predict the next price move, and their input preprocessing."""
