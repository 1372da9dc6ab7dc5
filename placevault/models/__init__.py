"""Models for imputing missing values."""
