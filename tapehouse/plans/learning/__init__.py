"""Plans for statistical analysis and machine learning."""
