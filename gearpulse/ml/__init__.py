"""Training, tuning, explaining and applying damage models."""
