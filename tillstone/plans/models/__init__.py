"""Models trained on payments and complaint narratives."""
