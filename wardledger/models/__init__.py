"""Features, training and evaluation of the 30-day readmission models."""
