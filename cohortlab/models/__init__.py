"""Distributed fitting of linear models, principal components and clusters."""
