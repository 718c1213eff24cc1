"""Budget control for every organisational unit."""
