"""Models trained on the matches mart. Predictive models train only on games before a cutoff."""
