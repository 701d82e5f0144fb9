"""Analyses of counties, insured sites and the event catalogue."""
