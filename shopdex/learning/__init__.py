"""Models trained on manually verified data or high-confidence rule-based labels."""
