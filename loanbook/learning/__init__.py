"""Training, persistence and scoring for the default, prepayment and loss severity models."""
