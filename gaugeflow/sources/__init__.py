"""Data sources: recorded feeds, landing directories, text files, topics and synthetic test data."""
