"""Delay classifier: training set, features, boosted trees, metrics and scoring."""
