"""Jobs for training data preparation and for model fitting, explanation and scoring."""
