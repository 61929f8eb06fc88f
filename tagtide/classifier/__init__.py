"""The word-frequency topic classifier: labels, training, scoring and evaluation."""
