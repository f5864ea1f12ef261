"""Classifier training, evaluation, persistence and scoring."""
