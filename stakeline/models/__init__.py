"""Machine learning counterparts of the rule-based labels, and label parameter tuning."""
