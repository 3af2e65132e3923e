"""Reports on individual players, whether they are on the ladder or not."""
