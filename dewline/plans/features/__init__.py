"""Feature engineering and training data preparation jobs, with equivalent reference SQL."""
