"""Labelling, training, saving, scoring and evaluation of the three sensor models."""
