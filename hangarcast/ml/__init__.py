"""Classifier training, validation, persistence and scoring."""
