"""Model training and scoring on MLlib."""
