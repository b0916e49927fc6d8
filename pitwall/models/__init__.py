"""Estimators and utilities for training, comparing, saving and explaining models."""
